"""Compute and publish all dashboard panels in one run."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from haulscope.operators.summaries import count_nulls, aggregate_tables
from haulscope.plans.dashboard import cost, customers, delivery, fulfillment, stock
from haulscope.plans.quality import panels as quality
from haulscope.plans.quality.measures import take_measures
from haulscope.session import run_concurrently
from haulscope.sources.catalog import Source, read_source_tables
from haulscope.sources.published import Output
from haulscope.sources.scratch import materialize

STANDALONE_PANELS = (
    delivery.on_time_rate_monthly,
    delivery.delivery_time_by_carrier_route,
    delivery.delay_reasons_by_route,
    delivery.failed_delivery_reasons,
    cost.cost_by_carrier_route,
    cost.cost_trend_monthly,
    stock.warehouse_utilization,
    stock.utilization_by_warehouse_type,
    stock.inventory_turnover_by_category,
    stock.stockout_rate_by_category,
    customers.order_volume_monthly,
)

# Maps each of the 27 panel names to its job.
PANEL_JOBS = {
    job.__name__: job
    for job in (
        *STANDALONE_PANELS,
        *(getattr(quality, name) for name in quality.PANELS),
        fulfillment.fulfillment_time_by_priority,
        fulfillment.fulfillment_trend_monthly,
        delivery.delay_rate_monthly,
        delivery.failed_delivery_rate_monthly,
        customers.order_volume_by_customer_type,
        customers.top_customers_by_orders,
        customers.orders_per_customer_percentiles,
    )
}


@dataclass(frozen=True)
class PanelGroup:
    """Panels derived from a shared base DataFrame (``figures``), which is computed only once."""

    figures: Callable[[], DataFrame]
    panels: Mapping[str, Callable[[DataFrame], DataFrame]]


def dashboard_refresh(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Compute all 27 panels, publish each as a table, and report the size of each stored table.

    Each table is replaced atomically and independently of the others. Rerunning with the same
    ``run_id`` computes only the tables that the interrupted run did not finish.
    """
    output = Output(spark, output_dir)

    def publish_group(group: PanelGroup) -> dict[str, DataFrame]:
        tables = {name: output.table(name) for name in group.panels}
        pending = [
            name
            for name in tables
            if not run_id or tables[name].notes.get("run_id") != run_id
        ]
        if pending:
            base_df = (
                materialize(group.figures()) if len(pending) > 1 else group.figures()
            )
            panels = {name: group.panels[name](base_df) for name in pending}
            run_concurrently(
                spark,
                lambda name: tables[name].replace(panels[name], run_id=run_id),
                pending,
            )
        return {name: table.read() for name, table in tables.items()}

    published_groups = run_concurrently(
        spark,
        publish_group,
        _build_panel_groups(spark, read_source_tables(spark, source)),
    )
    return aggregate_tables(
        {name: df for group in published_groups for name, df in group.items()},
        "result_name",
        lambda _, df: [
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            count_nulls(df),
        ],
    )


def _build_panel_groups(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> list[PanelGroup]:
    shared_groups = [
        PanelGroup(
            partial(take_measures, spark, tables, *quality.METRICS), quality.PANELS
        ),
        PanelGroup(
            partial(fulfillment.count_waits, spark, tables, "month", "customer_type"),
            {
                "fulfillment_time_by_priority": fulfillment.waits_by_priority,
                "fulfillment_trend_monthly": fulfillment.waits_by_month,
            },
        ),
        PanelGroup(
            partial(
                delivery.monthly_incidents, spark, tables, *delivery.INCIDENT_CONDITIONS
            ),
            {
                "delay_rate_monthly": delivery.delay_rate,
                "failed_delivery_rate_monthly": delivery.failure_rate,
            },
        ),
        PanelGroup(
            partial(customers.orders_per_customer, tables["customer_orders"]),
            {
                "order_volume_by_customer_type": partial(
                    customers.volume_by_type, tables["customers"]
                ),
                "top_customers_by_orders": partial(
                    customers.top_customers, tables["customers"]
                ),
                "orders_per_customer_percentiles": customers.order_count_percentiles,
            },
        ),
    ]
    standalone_groups = [
        PanelGroup(partial(job, spark, tables), {job.__name__: lambda df: df})
        for job in STANDALONE_PANELS
    ]
    return shared_groups + standalone_groups
