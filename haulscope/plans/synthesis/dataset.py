"""Generate a complete synthetic dataset and measure the defects injected into it."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from math import ceil
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulscope.functions.chance import DEFAULT_SEED
from haulscope.functions.text import map_values
from haulscope.plans.quality.measures import CRITICAL_COLUMNS
from haulscope.plans.quality.validation import CHECKS, run_checks, validate_row_counts
from haulscope.plans.synthesis import tables
from haulscope.schema import SOURCE_TABLES
from haulscope.sources.catalog import Source, read_table
from haulscope.sources.published import Output

MASTER_TABLES = ("warehouses", "products", "customers")
ROWS_PER_CUSTOMER = {
    "inventory": Fraction(1, 2),
    "customer_orders": 10,
    "shipments": 16,
    "order_shipments": 10,
    "shipment_items": 40,
}
MEAN_SCANS_PER_SHIPMENT = 3.5

# Expected defect rate per check. Injected weight errors within 1% of the true weight go undetected.
INJECTED_DEFECT_RATES = {
    **{f"null_{column}": tables.NULL_RATE for _, column in CRITICAL_COLUMNS},
    "orphan_products": tables.ORPHAN_RATE,
    "impossible_dates": tables.EARLY_DATE_RATE,
    "past_requested_dates": tables.EARLY_DATE_RATE,
    "missing_events": tables.UNTRACKED_RATE,
    "negative_inventory": tables.NEGATIVE_STOCK_RATE,
    "weight_mismatches": 0.0985,
}


def generate_test_dataset(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    row_counts: Mapping[str, int] = MappingProxyType({}),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate inventory, orders, shipments, links, items and events from the three master tables.

    All nine tables are published under ``test_dataset`` in the output directory, so they cannot be
    mistaken for real data. Actual and target row counts are published as ``test_dataset_sizes``.
    Tables omitted from ``row_counts`` scale with the customer count; events scale with shipments.
    Returns each quality check's counts for the written tables alongside the injected defect rate.
    """
    master_tables = {name: read_table(spark, source, name) for name in MASTER_TABLES}
    target_counts = _compute_target_row_counts(
        {name: df.count() for name, df in master_tables.items()}, row_counts
    )
    output = Output(spark, output_dir)
    dataset = Output(spark, f"{output.path}/test_dataset")
    generator = tables.TableGenerator(master_tables, target_counts, seed)

    def publish(**dfs: DataFrame) -> dict[str, DataFrame]:
        return dataset.publish_all(
            {name: _cast_to_schema(name, dfs[name]) for name in dfs}
        )

    published = publish(
        **master_tables,
        inventory=generator.inventory(),
        customer_orders=generator.customer_orders(),
        shipment_items=generator.shipment_items(),
    )
    published |= publish(shipments=generator.shipments(published["shipment_items"]))
    published |= publish(
        order_shipments=generator.order_shipments(
            published["customer_orders"], published["shipments"]
        ),
        delivery_events=generator.delivery_events(published["shipments"]),
    )
    output.publish(
        "test_dataset_sizes", validate_row_counts(spark, published, target_counts)
    )

    checks = [check for check in CHECKS if check.name in INJECTED_DEFECT_RATES]
    injected_rate = map_values(col("check_name"), INJECTED_DEFECT_RATES).alias(
        "planted_share"
    )
    check_results = run_checks(spark, published, checks)
    return check_results.select("check_name", "bad_count", "total_count", injected_rate)


def _compute_target_row_counts(
    master_counts: dict[str, int], row_counts: Mapping[str, int]
) -> dict[str, int]:
    if empty_tables := [name for name, count in master_counts.items() if not count]:
        raise ValueError(
            f"Nothing can be generated around empty {' and '.join(empty_tables)}"
        )
    if unsupported_tables := set(row_counts) - set(ROWS_PER_CUSTOMER):
        raise ValueError(
            f"The row count of {' and '.join(sorted(unsupported_tables))} cannot be chosen"
        )
    customer_count = master_counts["customers"]
    target_counts = {
        name: ceil(rate * customer_count) for name, rate in ROWS_PER_CUSTOMER.items()
    }
    target_counts |= row_counts
    if (
        min(target_counts.values()) < 1
        or target_counts["shipment_items"] < target_counts["shipments"]
    ):
        raise ValueError("Every table needs a row, and every shipment an item")
    event_count = round(
        target_counts["shipments"]
        * (1 - tables.UNTRACKED_RATE)
        * MEAN_SCANS_PER_SHIPMENT
    )
    return master_counts | target_counts | {"delivery_events": event_count}


def _cast_to_schema(table_name: str, df: DataFrame) -> DataFrame:
    """Select and cast columns to match the table's schema; values that overflow become null."""
    fields = SOURCE_TABLES[table_name].fields
    return df.select(*(col(field.name).try_cast(field.type) for field in fields))
