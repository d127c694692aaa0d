"""Inject a known number of defects into table copies to verify that quality checks detect them."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    lit,
    max_by,
    min_by,
    nullif,
    struct,
    when,
)

from haulscope.functions.chance import DEFAULT_SEED, ticket, uniform_int
from haulscope.functions.logistics import actual_date
from haulscope.operators.ordering import add_row_numbers
from haulscope.operators.sampling import exact_sample_condition
from haulscope.operators.summaries import union_all
from haulscope.plans.items import join_products
from haulscope.schema import PRODUCTS, SHIPMENTS, SHIPMENT_ITEMS, TableSchema
from haulscope.session import run_concurrently
from haulscope.sources.catalog import Source, read_tables
from haulscope.sources.published import Output

# Fraction of eligible rows that each defect modifies.
DEFECT_RATES = {
    "null_carrier": Fraction("0.04"),
    "impossible_date": Fraction("0.05"),
    "orphan_product": Fraction("0.09"),
    "duplicate_sku": Fraction("0.005"),
}
MAX_DAYS_EARLY = 9
MAX_ORPHAN_ID_OFFSET = 4999
MAX_SAMPLE_KEY = 2**63 - 1


@dataclass(frozen=True)
class ColumnMutation:
    """An update that sets ``column`` to ``new_value`` in rows where ``chosen`` is true."""

    defect: str
    column: str
    chosen: Column
    new_value: Column


@dataclass(frozen=True)
class InjectionPlan:
    """A table's mutations and its rows, including any helper columns the mutations need."""

    table: TableSchema
    rows: DataFrame
    changes: list[ColumnMutation]

    def copy(self) -> DataFrame:
        mutated_cols = {
            mutation.column: when(mutation.chosen, mutation.new_value).otherwise(
                col(mutation.column)
            )
            for mutation in self.changes
        }
        return self.rows.withColumns(mutated_cols).select(*self.table.columns)

    def log(self) -> DataFrame:
        return union_all(
            self.rows.filter(mutation.chosen).select(
                lit(mutation.defect).alias("defect"),
                col(self.table.key).alias("row_id"),
                col(mutation.column).cast("string").alias("old_value"),
                mutation.new_value.cast("string").alias("new_value"),
            )
            for mutation in self.changes
        )


def plant_test_defects(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject defects into exact-size random samples of three tables and return the change log.

    Publishes modified copies of ``shipments``, ``shipment_items`` and ``products`` under
    ``test_copies`` in the output directory, so they cannot be mistaken for the real tables. The
    change log is published as ``planted_defects``.
    """
    shipments, items, products = read_tables(
        spark, source, "shipments", "shipment_items", "products"
    )
    plans = run_concurrently(
        spark,
        lambda build_plan: build_plan(),
        [
            lambda: _inject_shipment_defects(shipments, seed),
            lambda: _inject_orphan_items(items, products, seed),
            lambda: _inject_duplicate_skus(products, seed),
        ],
    )
    tables = {f"test_copies/{plan.table.name}": plan.copy() for plan in plans}
    tables["planted_defects"] = union_all(plan.log() for plan in plans)
    return Output(spark, output_dir).publish_all(tables)["planted_defects"]


def _sample_defect_rows(
    eligible_df: DataFrame, key: str, defect: str, seed: int
) -> Column:
    return exact_sample_condition(
        eligible_df, ticket(key, seed, defect), DEFECT_RATES[defect]
    )


def _inject_shipment_defects(shipments: DataFrame, seed: int) -> InjectionPlan:
    has_carrier = col("carrier").isNotNull()
    in_carrier_sample = _sample_defect_rows(
        shipments.filter(has_carrier), "shipment_id", "null_carrier", seed
    )
    in_date_sample = _sample_defect_rows(
        shipments, "shipment_id", "impossible_date", seed
    )

    offset = uniform_int("shipment_id", seed, "days early", 1, MAX_DAYS_EARLY).cast(
        "int"
    )
    is_unchanged = date_sub("shipment_date", offset) == actual_date()
    days_early = when(is_unchanged, offset % MAX_DAYS_EARLY + 1).otherwise(offset)
    early_date = date_sub("shipment_date", days_early).cast("string")
    return InjectionPlan(
        SHIPMENTS,
        shipments,
        [
            ColumnMutation(
                "null_carrier", "carrier", has_carrier & in_carrier_sample, lit(None)
            ),
            ColumnMutation(
                "impossible_date", "actual_delivery", in_date_sample, early_date
            ),
        ],
    )


def _inject_orphan_items(
    items: DataFrame, products: DataFrame, seed: int
) -> InjectionPlan:
    joined = join_products(items, products)
    has_product = ~col("is_orphan")
    is_sampled = _sample_defect_rows(
        joined.filter(has_product), "shipment_item_id", "orphan_product", seed
    )
    max_id = products.agg(F.max("product_id")).scalar()
    offset = uniform_int(
        "shipment_item_id", seed, "unknown id", 1, MAX_ORPHAN_ID_OFFSET
    )
    mutation = ColumnMutation(
        "orphan_product", "product_id", has_product & is_sampled, max_id + offset
    )
    return InjectionPlan(SHIPMENT_ITEMS, joined, [mutation])


def _inject_duplicate_skus(products: DataFrame, seed: int) -> InjectionPlan:
    """Assign each sampled product a random unsampled SKU, or the next one if it equals its own.

    One product each with the minimum and maximum SKU is excluded from the sample, so that a
    different SKU is available to assign.
    """
    sku_order = struct("sku", "product_id")
    excluded_ids = products.agg(
        min_by("product_id", sku_order), max_by("product_id", sku_order)
    ).first()
    sample_key = when(col("product_id").isin(*excluded_ids), MAX_SAMPLE_KEY).otherwise(
        ticket("product_id", seed, "duplicate_sku")
    )
    is_sampled = exact_sample_condition(
        products, sample_key, DEFECT_RATES["duplicate_sku"]
    )
    candidates = add_row_numbers(
        products.filter(~is_sampled).select("sku").distinct(), ["sku"]
    )
    num_candidates = max(1, candidates.count)
    sku_index = uniform_int("product_id", seed, "donor", 1, num_candidates)
    replacement_sku = coalesce(nullif("drawn_sku", "sku"), "spare_sku")
    new_skus = (
        products.filter(is_sampled)
        .withColumns({"drawn": sku_index, "spare": sku_index % num_candidates + 1})
        .join(candidates.rows.toDF("drawn_sku", "drawn"), "drawn")
        .join(candidates.rows.toDF("spare_sku", "spare"), "spare")
        .select("product_id", replacement_sku.alias("new_sku"))
    )
    mutation = ColumnMutation(
        "duplicate_sku", "sku", col("new_sku") != col("sku"), col("new_sku")
    )
    return InjectionPlan(
        PRODUCTS, products.join(new_skus, "product_id", "left"), [mutation]
    )
