"""Fact tables partitioned by month, so that date-filtered reports read only the relevant months.

Orders are partitioned by ``order_date``. Shipments are partitioned by ``shipment_date``, as are
their order links, items and delivery events, regardless of their own dates. A date range therefore
contains complete shipments. Rows for unknown shipments have no day and go to the null partition.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, zeroifnull

from haulscope.functions.dates import month_start
from haulscope.operators.summaries import count_nulls, union_all
from haulscope.plans.dashboard.refresh import dashboard_refresh
from haulscope.plans.storage.masters import MASTER_TABLES, publish_facts
from haulscope.plans.upkeep.corrections import apply_corrections
from haulscope.schema import FACT_TABLES, SOURCE_TABLES
from haulscope.sources.catalog import Source, has_table, read_table
from haulscope.sources.layouts import NULL_MONTH_PARTITION, MonthlyTable, partition_of
from haulscope.sources.published import Manifest, Output, Table

FIRST_DAY = date(2024, 2, 10)
LAST_DAY = date(2024, 11, 20)


def store_facts_by_month(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Write the five fact tables partitioned by month and return per-partition statistics.

    All rows are written. The date range only affects the report, where ``rows_in_range`` counts the
    rows that a read of that range returns.
    """
    output = Output(spark, output_dir)
    _write_monthly_store(output, source)
    return union_all(
        _compute_partition_stats(output, name, first_day, last_day)
        for name in FACT_TABLES
    )


def correct_facts_by_month(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Apply shipment corrections to the monthly store, rewriting only the affected partitions.

    The first run loads the source's fact tables; later runs read only its ``shipment_corrections``.
    When a shipment's date changes, its links, items and events move with it. When a shipment is
    inserted, its orphaned rows move out of the null partition. The report lists each partition's
    row count, first and last day, and whether it was ``rewritten`` by this run.
    """
    output = Output(spark, output_dir)
    if not _is_partitioned_by_month(output):
        _write_monthly_store(output, source)
    previous_folders = {name: set(output.table(name).folders()) for name in FACT_TABLES}
    apply_corrections(
        output, output.path, read_table(spark, source, "shipment_corrections")
    )

    def build_report(name: str) -> DataFrame:
        table = output.table(name)
        rewritten_partitions = [
            partition_of(folder)
            for folder in set(table.folders()) - previous_folders[name]
        ]
        is_rewritten = coalesce(
            col("month").cast("string"), lit(NULL_MONTH_PARTITION)
        ).isin(rewritten_partitions)
        aggregates = [count("*").alias("row_count"), F.min("day").alias("first_day")]
        monthly_stats = (
            table.read()
            .groupBy("month")
            .agg(*aggregates, F.max("day").alias("last_day"))
        )
        return monthly_stats.select(
            lit(name).alias("table_name"), "*", is_rewritten.alias("rewritten")
        )

    return union_all(map(build_report, FACT_TABLES))


def read_facts_between(
    spark: SparkSession, store: str, first_day: date, last_day: date
) -> Source:
    """Return a source, usable by any job, with the fact tables filtered to an inclusive date range.

    Partitions outside the range are pruned before file listing. Master tables are not filtered.
    """
    return _build_source(
        spark, store, lambda table: _read_date_range(table, first_day, last_day)
    )


def read_facts_on_days(spark: SparkSession, store: str, days: DataFrame) -> Source:
    """Return a source with the fact tables filtered to ``days``, a single-column date DataFrame.

    Spark uses dynamic partition pruning to read only the matching months.
    """
    return _build_source(spark, store, lambda table: read_table_on_days(table, days))


def read_table_on_days(table: Table, days: DataFrame) -> DataFrame:
    """Read the rows for ``days`` from a month-partitioned table, with ``day`` and ``month``."""
    # Dynamic partition pruning needs a filter on this side of the join. The broadcast size is
    # bounded by the number of distinct dates.
    target_days = (
        days.toDF("day")
        .filter(col("day").between(f"{date.min}", f"{date.max}"))
        .distinct()
    )
    target_days = broadcast(target_days.withColumn("month", month_start("day")))
    return table.read().join(target_days, ["month", "day"], "semi")


def ensure_monthly_store(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> Output:
    """Return the source if partitioned by month, else a new partitioned copy in ``output_dir``."""
    if not isinstance(source, Mapping) and _is_partitioned_by_month(
        existing_store := Output(spark, source)
    ):
        return existing_store
    output = Output(spark, output_dir)
    _write_monthly_store(output, source)
    return output


def dashboard_between(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Publish all 27 panels for a date range from the month-partitioned fact tables."""
    return dashboard_refresh(
        spark, read_facts_between(spark, source, first_day, last_day), output_dir
    )


def _is_partitioned_by_month(output: Output) -> bool:
    return all(output.table(name).notes.get("by_month") for name in FACT_TABLES)


def _write_monthly_store(output: Output, source: Source) -> None:
    facts = {name: read_table(output.spark, source, name) for name in FACT_TABLES}
    partitioning_id = uuid4().hex

    def stage_table(name: str) -> Manifest:
        table = MonthlyTable(output, name)
        return table.draft(
            table.dealt(facts[name], facts["shipments"]), partitioning_id
        )

    publish_facts(output, source, stage_table)


def _build_source(
    spark: SparkSession, store: str, read_fact_table: Callable[[Table], DataFrame]
) -> Source:
    tables = {
        n: read_table(spark, store, n)
        for n in MASTER_TABLES
        if has_table(spark, store, n)
    }
    for name in FACT_TABLES:
        table = Table(spark, f"{store}/{name}")
        if not table.notes.get("by_month"):
            raise ValueError(
                f"{table.path} is not stored by month; run store_facts_by_month"
            )
        tables[name] = read_fact_table(table).select(*SOURCE_TABLES[name].columns)
    return tables


def _read_date_range(table: Table, first_day: date, last_day: date) -> DataFrame:
    months = map(partition_of, table.folders())
    lower_bound = first_day.replace(day=1).isoformat()
    upper_bound = last_day.isoformat()
    df = table.read([month for month in months if lower_bound <= month <= upper_bound])
    return df.filter(col("day").between(first_day.isoformat(), upper_bound))


def _compute_partition_stats(
    output: Output, name: str, first_day: date, last_day: date
) -> DataFrame:
    schema = SOURCE_TABLES[name]
    table = output.table(name)
    df = table.read()
    in_range_counts = (
        _read_date_range(table, first_day, last_day).groupBy("month").count()
    )
    stats = df.groupBy("month").agg(
        count("*").alias("row_count"),
        count_nulls(df.select(*schema.columns)),
        F.min(schema.key).alias("min_id"),
        F.max(schema.key).alias("max_id"),
    )
    return stats.join(in_range_counts, "month", "left").select(
        lit(name).alias("table_name"),
        *stats.columns,
        zeroifnull("count").alias("rows_in_range"),
    )
