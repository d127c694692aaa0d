"""Generate the six synthetic tables, with chronological ids and defects injected at known rates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    date_add,
    datediff,
    exp,
    explode,
    expr,
    floor,
    lit,
    make_dt_interval,
    sequence,
    when,
    zeroifnull,
)

from haulscope.functions.chance import ticket
from haulscope.functions.numbers import sum_columns
from haulscope.operators.joins import attach
from haulscope.operators.ordering import OrderedRows, add_row_numbers, running_total
from haulscope.plans.insights import freight
from haulscope.plans.items import compute_item_weights
from haulscope.plans.planning import transit
from haulscope.plans.planning.demand import seasonal_weight, compute_throughput_weights
from haulscope.plans.quality.defects import MAX_DAYS_EARLY, MAX_ORPHAN_ID_OFFSET
from haulscope.plans.routes import with_route
from haulscope.plans.synthesis.draws import (
    RandomColumnGenerator,
    allocate_ids_by_weight,
    multiply_divide,
    join_by_position,
)
from haulscope.plans.upkeep.catalogue import derive_stock_status
from haulscope.session import run_concurrently, get_shuffle_partitions
from haulscope.sources.scratch import materialize

FIRST_DAY, LAST_DAY = "2021-01-01", "2024-12-31"

# Probability of each injected defect, and the range of multipliers for mismatched weights.
NULL_RATE = 0.04
ORPHAN_RATE = 0.09
EARLY_DATE_RATE = 0.05
UNTRACKED_RATE = 0.15
NEGATIVE_STOCK_RATE = 0.03
WEIGHT_MISMATCH_RATE = 0.1
WEIGHT_MISMATCH_FACTORS = (0.5, 1.8)

# Order and shipment mix.
BUSINESS_ORDER_SHARE = 0.7
LINKED_ORDER_SHARE = 0.9
DIRECT_SHIPMENT_SHARE = 0.2
# With this exponent, the top 0.1% of customers place 10% of the orders.
CUSTOMER_SKEW = 3

# Frequency of each categorical value, in percent.
PRIORITY_WEIGHTS = {"standard": 70, "express": 24, "critical": 6}
ORDER_STATUS_WEIGHTS = {"delivered": 72, "shipped": 14, "processing": 8, "cancelled": 6}
SHIPMENT_STATUS_WEIGHTS = {
    "delivered": 82,
    "in_transit": 10,
    "failed": 5,
    "returned": 3,
}
CONDITION_WEIGHTS = {"good": 94, "damaged": 4, "missing": 2}
DELAY_REASON_WEIGHTS = {
    "none": 84,
    "weather": 6,
    "capacity": 5,
    "customs": 3,
    "address_issue": 2,
}
CARRIER_WEIGHTS = {
    "Quillhaul": 28,
    "Brontavex": 23,
    "Zephmarq": 20,
    "Ostrelpost": 15,
    "Velmoorline": 10,
    "Nimbrelco": 4,
}

ORIGIN_SLOTS = 20_000
WEIGHT_UNITS = 10**9
ROWS_PER_TASK = 100_000


class TableGenerator:
    """Generate each table from the master tables, target row counts and upstream generated tables."""

    def __init__(
        self,
        master_tables: Mapping[str, DataFrame],
        row_counts: Mapping[str, int],
        seed: int,
    ):
        self.warehouses = master_tables["warehouses"]
        self.products = master_tables["products"]
        self.spark = self.warehouses.sparkSession
        self.sizes = row_counts
        self.seed = seed
        is_private = col("customer_type") != "B2B"
        customers = master_tables["customers"].select(
            is_private.alias("is_private"), "customer_id"
        )
        self.n_businesses = customers.filter("NOT is_private").count()
        self.sites, self.catalogue, self.accounts, self.calendar, self.origins = (
            run_concurrently(
                self.spark,
                lambda build_lookup: build_lookup(),
                [
                    lambda: add_row_numbers(
                        self.warehouses.select("warehouse_id"), ["warehouse_id"]
                    ),
                    lambda: add_row_numbers(
                        self.products.select("product_id"), ["product_id"]
                    ),
                    lambda: add_row_numbers(
                        customers, ["is_private", ticket("customer_id", seed, "rank")]
                    ),
                    self._calendar,
                    self._origin_slots,
                ],
            )
        )

    def inventory(self) -> DataFrame:
        rng = RandomColumnGenerator("inventory_id", self.seed)
        df = self._ids("inventory", rng.row_id)
        df = join_by_position(
            df, self.sites.rows, rng.whole("site", 1, self.sites.count)
        )
        df = join_by_position(
            df, self.catalogue.rows, rng.whole("item", 1, self.catalogue.count)
        )
        negative_quantity = when(
            rng.happens("negative", NEGATIVE_STOCK_RATE), rng.whole("owed", -40, -1)
        )
        age = make_dt_interval(mins=rng.whole("age", 0, 90 * 24 * 60).cast("int"))
        inventory_df = df.withColumns(
            {
                "quantity_on_hand": negative_quantity.otherwise(
                    rng.whole("held", 0, 800)
                ),
                "reorder_level": rng.whole("level", 20, 150),
                "last_updated": lit(LAST_DAY).cast("timestamp_ntz") - age,
            }
        ).withColumn("stock_status", derive_stock_status())
        return _inject_nulls(inventory_df, rng, "quantity_on_hand", "reorder_level")

    def customer_orders(self) -> DataFrame:
        rng = RandomColumnGenerator("order_id", self.seed)
        n_private = self.accounts.count - self.n_businesses
        business_share = (
            BUSINESS_ORDER_SHARE * bool(self.n_businesses) if n_private else 1
        )
        relative_rank = rng.between("customer", 0, 1) ** CUSTOMER_SKEW
        customer_index = when(
            rng.happens("business", business_share),
            floor(relative_rank * self.n_businesses),
        ).otherwise(floor(relative_rank * n_private) + self.n_businesses)
        df = self._dated(
            "customer_orders", rng, "order_date", "fulfillment_warehouse_id"
        )
        requested_date = rng.days_after("lead time", "order_date", 2, 21)
        orders_df = join_by_position(
            df, self.accounts.rows, customer_index + 1
        ).withColumns(
            {
                "order_priority": rng.one_of("priority", PRIORITY_WEIGHTS),
                "requested_delivery_date": _inject_early_dates(
                    rng, "order_date", requested_date
                ),
                "order_status": rng.one_of("status", ORDER_STATUS_WEIGHTS),
                "total_amount": when(col("is_private"), 15).otherwise(300)
                * exp(rng.between("amount", 0, 3.5)),
            }
        )
        return _inject_nulls(
            orders_df, rng, "order_priority", "fulfillment_warehouse_id"
        )

    def shipment_items(self) -> DataFrame:
        """Generate one item per shipment so that none is empty, then assign the rest at random."""
        rng = RandomColumnGenerator("shipment_item_id", self.seed)
        n_shipments = self.sizes["shipments"]
        df = self._ids("shipment_items", rng.row_id)
        item_id = col(rng.row_id)
        df = join_by_position(
            df, self.catalogue.rows, rng.whole("item", 1, self.catalogue.count)
        )
        max_product_id = self.products.agg(F.max("product_id")).scalar()
        unknown_product_id = max_product_id + rng.whole(
            "unknown", 1, MAX_ORPHAN_ID_OFFSET
        )
        orphan_product_id = when(rng.happens("orphan", ORPHAN_RATE), unknown_product_id)
        sequential_shipment_id = when(item_id <= n_shipments, item_id)
        return df.withColumns(
            {
                "shipment_id": sequential_shipment_id.otherwise(
                    rng.whole("shipment", 1, n_shipments)
                ),
                "product_id": orphan_product_id.otherwise(col("product_id")),
                "quantity": rng.whole("quantity", 1, 12),
                "condition_on_arrival": rng.one_of("condition", CONDITION_WEIGHTS),
            }
        )

    def shipments(self, items: DataFrame) -> DataFrame:
        rng = RandomColumnGenerator("shipment_id", self.seed)
        df = self._dated("shipments", rng, "shipment_date", "origin_warehouse_id")
        df = join_by_position(
            df, self.sites.rows, rng.whole("site", 1, self.sites.count)
        )
        is_transfer = ~rng.happens("direct", DIRECT_SHIPMENT_SHARE)
        mismatch_factor = rng.between("error", *WEIGHT_MISMATCH_FACTORS)
        weight_factor = when(
            rng.happens("misweighed", WEIGHT_MISMATCH_RATE), mismatch_factor
        ).otherwise(1)
        with_weights_df = df.join(
            compute_item_weights(items, self.products), "shipment_id", "left"
        ).withColumns(
            {
                "dest_warehouse_id": when(is_transfer, col("warehouse_id")),
                "carrier": rng.one_of("carrier", CARRIER_WEIGHTS),
                "shipment_status": rng.one_of("status", SHIPMENT_STATUS_WEIGHTS),
                "total_weight": F.round(zeroifnull("item_weight") * weight_factor, 2),
            }
        )

        def add_jitter(amount: Column, salt: str, tolerance_percent: int) -> Column:
            """Add random noise in whole cents, so rounding cannot push it outside the tolerance."""
            cents = F.round(amount * 100)
            jitter = (
                cents * rng.between(salt, -tolerance_percent, tolerance_percent) / 100
            ).cast("bigint")
            return (cents + jitter) / 100

        transit_day_bounds = map(
            transit.standard_days, [transit.FASTEST_DAYS, transit.SLOWEST_DAYS]
        )
        arrival_date = rng.days_after("slip", "estimated_delivery", -3, 1)
        tariff = col("total_weight").try_cast("decimal(10,2)") * freight.tariff_per_kg()
        shipment_cost = col("shipment_cost")
        shipments_df = (
            with_route(with_weights_df, self.warehouses, "left")
            .withColumn(
                "estimated_delivery",
                rng.days_after("promise", "shipment_date", *transit_day_bounds),
            )
            .withColumn(
                "actual_delivery",
                _inject_early_dates(rng, "shipment_date", arrival_date),
            )
            .withColumn(
                "shipment_cost", add_jitter(tariff, "bill", freight.TARIFF_TOLERANCE)
            )
            .withColumn(
                "total_cost",
                add_jitter(shipment_cost, "total", freight.TOTAL_COST_TOLERANCE),
            )
            .withColumn(
                "cost_amount",
                add_jitter(shipment_cost, "amount", freight.COST_AMOUNT_TOLERANCE),
            )
        )
        return _inject_nulls(shipments_df, rng, "carrier", "shipment_cost")

    def order_shipments(self, orders: DataFrame, shipments: DataFrame) -> DataFrame:
        """Generate order-shipment links, distributed evenly across linked orders and shipments."""
        rng = RandomColumnGenerator("order_shipment_id", self.seed)
        n_links = self.sizes["order_shipments"]
        is_linked = RandomColumnGenerator("order_id", self.seed).happens(
            "linked", LINKED_ORDER_SHARE
        )
        shipped_orders = orders.filter(
            col("order_status").isin("delivered", "shipped") & is_linked
        )
        linked_orders = add_row_numbers(
            shipped_orders.select("order_id", "order_date"), ["order_id"]
        )

        def scale_id_to_position(row_count: int) -> Column:
            return multiply_divide(col(rng.row_id) - 1, row_count, n_links) + 1

        links_df = self._ids("order_shipments", rng.row_id)
        links_df = join_by_position(
            links_df, linked_orders.rows, scale_id_to_position(linked_orders.count)
        )
        links_df = links_df.withColumn(
            "shipment_id", scale_id_to_position(self.sizes["shipments"])
        )
        packing_days = rng.between(
            "packing", 0, datediff("shipment_date", "order_date")
        ).cast("int")
        return attach(links_df, shipments, "shipment_id").withColumn(
            "fulfillment_date", date_add("order_date", packing_days)
        )

    def delivery_events(self, shipments: DataFrame) -> DataFrame:
        rng = RandomColumnGenerator("shipment_id", self.seed)
        step = col("step")
        origin_cities_df = self.warehouses.selectExpr(
            "warehouse_id AS origin_warehouse_id", "city"
        )
        n_steps = rng.whole(
            "steps", transit.MIN_STEPS, len(transit.STEP_HOUR_RANGES)
        ).alias("steps")
        tracked_df = attach(shipments, origin_cities_df, "origin_warehouse_id").filter(
            ~rng.happens("untracked", UNTRACKED_RATE)
        )
        step_counts_df = tracked_df.select(
            "shipment_id", "shipment_date", "shipment_status", "city", n_steps
        )
        elapsed_minutes = sum_columns(
            when(
                step >= step_number,
                rng.whole(f"step {step_number}", 60 * low, 60 * high),
            ).otherwise(0)
            for step_number, (low, high) in enumerate(transit.STEP_HOUR_RANGES, start=1)
        )
        elapsed = make_dt_interval(mins=elapsed_minutes.cast("int"))
        return (
            running_total(step_counts_df, ["shipment_id"], "steps")
            .rows.withColumn("step", explode(sequence(lit(1), "steps")))
            .withColumn("event_id", col("running_total") - col("steps") + step)
            .withColumn("event_type", transit.event_type_for_step(step, col("steps")))
            .withColumn(
                "event_timestamp", col("shipment_date").cast("timestamp_ntz") + elapsed
            )
            .withColumnRenamed("city", "location")
            .withColumn(
                "delay_reason",
                RandomColumnGenerator("event_id", self.seed).one_of(
                    "delay", DELAY_REASON_WEIGHTS
                ),
            )
        )

    def _ids(self, table_name: str, id_col: str) -> DataFrame:
        row_count = self.sizes[table_name]
        n_partitions = min(
            get_shuffle_partitions(self.spark), 1 + row_count // ROWS_PER_TASK
        )
        return self.spark.range(1, row_count + 1, numPartitions=n_partitions).toDF(
            id_col
        )

    def _dated(
        self,
        table_name: str,
        rng: RandomColumnGenerator,
        date_col: str,
        origin_col: str,
    ) -> DataFrame:
        """Generate a table's ids with seasonally weighted dates and warehouses sampled by planned share."""
        allocated_df = allocate_ids_by_weight(
            self.calendar, self.sizes[table_name], rng.row_id
        )
        df = allocated_df.select(rng.row_id, col("day").alias(date_col))
        origins_df = self.origins.withColumnRenamed("warehouse_id", origin_col)
        return join_by_position(df, origins_df, rng.whole("origin", 1, ORIGIN_SLOTS))

    def _calendar(self) -> OrderedRows:
        days = explode(expr(f"sequence(DATE '{FIRST_DAY}', DATE '{LAST_DAY}')")).alias(
            "day"
        )
        weight = ceil(seasonal_weight(col("day"), lit(LAST_DAY)) * WEIGHT_UNITS)
        calendar_df = self.spark.range(1).select(days).withColumn("weight", weight)
        return running_total(calendar_df, ["day"], "weight")

    def _origin_slots(self) -> DataFrame:
        """Allocate numbered sampling slots to warehouses by planned share, or equally if none has one."""
        throughput_df = compute_throughput_weights(self.warehouses)
        has_planned_share = throughput_df.agg(F.max("claim") > 0).scalar()
        weight = when(has_planned_share, ceil(col("claim") * WEIGHT_UNITS)).otherwise(1)
        weighted_df = throughput_df.select(
            "warehouse_id", weight.alias("weight")
        ).filter("weight > 0")
        slots_df = allocate_ids_by_weight(
            running_total(weighted_df, ["warehouse_id"], "weight"), ORIGIN_SLOTS, "slot"
        )
        return materialize(slots_df.withColumnRenamed("slot", "position"))


def _inject_nulls(
    df: DataFrame, rng: RandomColumnGenerator, *columns: str
) -> DataFrame:
    return df.withColumns(
        {
            name: when(~rng.happens(f"no {name}", NULL_RATE), col(name))
            for name in columns
        }
    )


def _inject_early_dates(
    rng: RandomColumnGenerator, start_col: str, default_date: Column
) -> Column:
    early_date = rng.days_after("days early", start_col, -MAX_DAYS_EARLY, -1)
    return when(rng.happens("early", EARLY_DATE_RATE), early_date).otherwise(
        default_date
    )
