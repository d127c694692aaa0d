"""Write the nine tables while preserving their bucketing by shipment or partitioning by month.

Applying a layout costs a shuffle, which is wasted if the next repair job writes plain files again.
Jobs therefore open their target with :func:`open_table_with_layout` and do not need to know how it
is stored.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, when

from haulscope.functions.dates import month_start
from haulscope.operators.joins import attach
from haulscope.operators.summaries import create_empty_df
from haulscope.schema import SHIPMENT_DETAILS, SOURCE_TABLES
from haulscope.session import run_concurrently
from haulscope.sources.buckets import BucketSpec
from haulscope.sources.catalog import Source, read_table
from haulscope.sources.files import StoragePath
from haulscope.sources.published import Manifest, Output, Table
from haulscope.sources.scratch import materialize

PARTITION_DATE_COLUMNS = {"customer_orders": "order_date", "shipments": "shipment_date"}
# The value Spark uses in the folder name of a null partition.
NULL_MONTH_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_DAY_CHANGED_CONDITION = "old_day IS DISTINCT FROM new_day"


def open_table_with_layout(output: Output, name: str) -> Table:
    """Open a table so that writes preserve its current layout. New tables use plain files."""
    table = output.table(name)
    if bucket_config := table.notes.get("buckets"):
        return BucketedTable(output, name, BucketSpec(**bucket_config))
    return MonthlyTable(output, name) if table.notes.get("by_month") else table


def partition_of(folder: str) -> str:
    """Return the value from a ``<column>=<value>`` folder name, or "" if it is not a partition."""
    return folder.rpartition("/")[2].partition("=")[2]


def replace_tables(
    output: Output, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite tables concurrently, preserving their layouts and committing each separately."""

    def write_table(name: str) -> DataFrame:
        return (
            open_table_with_layout(output, name)
            .replace(tables[name])
            .select(*tables[name].columns)
        )

    # Write shipments first, because month-partitioned detail tables take their dates from it.
    shipments_first = "shipments" in tables and output.table("shipments").notes.get(
        "by_month"
    )
    written = {"shipments": write_table("shipments")} if shipments_first else {}
    remaining = [name for name in tables if name not in written]
    return written | dict(
        zip(remaining, run_concurrently(output.spark, write_table, remaining))
    )


def upsert_rows(
    output: Output, source: Source, name: str, updates_df: DataFrame
) -> None:
    """Upsert ``updates_df``, which must have unique keys, into a source table and publish it.

    When a month-partitioned table is updated in place, only the partitions holding the old or new
    versions of these rows are rewritten.
    """
    table = open_table_with_layout(output, name)
    key = SOURCE_TABLES[name].key
    if isinstance(table, MonthlyTable) and str(source).rstrip("/") == output.path:
        table.upsert(updates_df, key)
    else:
        unchanged_df = read_table(output.spark, source, name).join(
            updates_df, key, "left_anti"
        )
        table.replace(unchanged_df.unionByName(updates_df))


class BucketedTable(Table):
    """A table that is bucketed on write according to a :class:`BucketSpec`."""

    def __init__(self, output: Output, name: str, bucket_spec: BucketSpec):
        super().__init__(output.spark, f"{output.path}/{name}")
        self._buckets = bucket_spec

    def dealt(self, rows: DataFrame) -> DataFrame:
        return self._buckets.dealt(rows)

    def draft(self, rows: DataFrame, **notes) -> Manifest:
        notes["buckets"] = self._buckets._asdict()
        return super().draft(rows, self._buckets.write, **notes)


class MonthlyTable(Table):
    """A fact table with additional ``day`` and ``month`` columns, partitioned by month.

    Detail tables (links, items and scans) take ``day`` from their shipment and are updated when a
    write adds or removes that shipment or changes its date. They are committed just before the
    shipments, and all four manifests record the same ``dating`` token. A failure between commits
    loses no rows: the next shipments write uses the token to detect out-of-sync tables and
    recomputes their dates.
    """

    def __init__(self, output: Output, name: str):
        super().__init__(output.spark, f"{output.path}/{name}")
        self._output, self._name = output, name

    def dealt(
        self, rows: DataFrame, shipments_df: DataFrame | None = None
    ) -> DataFrame:
        """Add the date columns and repartition by month.

        Detail tables take their dates from ``shipments_df``, which defaults to the shipments table
        in the same output.
        """
        return _repartition_by_month(self._dated(rows, shipments_df))

    def draft(self, rows: DataFrame, dating: str | None = None) -> Manifest:
        """Write uncommitted month partitions, sorted by day so that date range scans are cheap."""
        folder = f"data-{uuid4().hex}"
        sorted_df = rows.sortWithinPartitions(
            "month", "day", SOURCE_TABLES[self._name].key
        )
        sorted_df.write.parquet(f"{self.path}/{folder}", partitionBy="month")
        partition_names = StoragePath(
            self.spark, f"{self.path}/{folder}"
        ).names_descending("month=*")
        month_folders = {
            name.removeprefix("month="): f"{folder}/{name}" for name in partition_names
        }
        dating = dating or self._output.table("shipments").notes.get("dating")
        return Manifest(
            rows.schema.jsonValue(), month_folders, {"by_month": True, "dating": dating}
        )

    def commit(self, manifest: Manifest) -> None:
        if self._name == "shipments":
            manifest = self._take_details_along(manifest)
        super().commit(manifest)

    def upsert(self, updates_df: DataFrame, key: str) -> None:
        """Upsert rows by rewriting the affected months, reading only the keys of other months."""
        dated_df = materialize(self._dated(updates_df))
        old_days_df = self.read().join(dated_df, key, "left_semi").select("day")
        months = _collect_month_partitions(dated_df.select("day").union(old_days_df))
        unchanged_df = self.read(months).join(dated_df, key, "left_anti").drop("month")
        self.commit(self._with_months(months, unchanged_df.unionByName(dated_df)))

    def compact(self, months: Collection[str]) -> None:
        """Compact each given month into one folder. No dates change, so details need no update."""
        super().commit(self._with_months(months, self.read(months).drop("month")))

    def _dated(
        self, rows: DataFrame, shipments_df: DataFrame | None = None
    ) -> DataFrame:
        if self._name in PARTITION_DATE_COLUMNS:
            return rows.withColumn("day", col(PARTITION_DATE_COLUMNS[self._name]))
        if shipments_df is None:
            shipments_df = read_table(self.spark, self._output.path, "shipments")
        shipment_days_df = shipments_df.select(
            "shipment_id", col("shipment_date").alias("day")
        )
        return attach(rows, shipment_days_df, "shipment_id", "left")

    def _with_months(self, months: Collection[str], dated_df: DataFrame) -> Manifest:
        """Write ``dated_df`` and return the current manifest with ``months`` replaced by it."""
        manifest = self._current()
        folders = manifest.folders.items()
        unchanged_folders = {
            name: folder
            for name, folder in folders
            if partition_of(folder) not in months
        }
        new_folders = (
            self.draft(_repartition_by_month(dated_df)).folders if months else {}
        )
        return replace(manifest, folders=unchanged_folders | new_folders)

    def _take_details_along(self, shipments_manifest: Manifest) -> Manifest:
        old_folders = set(self._current().folders.values())
        new_folders = set(shipments_manifest.folders.values())
        old_days_df = self._shipment_dates(old_folders - new_folders).toDF(
            "shipment_id", "old_day"
        )
        new_days_df = self._shipment_dates(new_folders - old_folders).toDF(
            "shipment_id", "new_day"
        )
        day_changes_df = materialize(
            old_days_df.join(new_days_df, "shipment_id", "full").filter(
                _DAY_CHANGED_CONDITION
            )
        )
        old_months = _collect_month_partitions(day_changes_df.select("old_day"))
        notes = shipments_manifest.notes | {"dating": uuid4().hex}

        def sync_dates(detail_table: MonthlyTable) -> Manifest:
            if detail_table.notes.get("dating") == self.notes.get("dating"):
                return detail_table._with_moves(day_changes_df, old_months)
            rows = detail_table.read().drop("day", "month")
            return detail_table.draft(
                detail_table.dealt(rows, self._shipment_dates(new_folders))
            )

        tables = [
            open_table_with_layout(self._output, name) for name in SHIPMENT_DETAILS
        ]
        tables = [table for table in tables if isinstance(table, MonthlyTable)]
        for table, manifest in zip(
            tables, run_concurrently(self.spark, sync_dates, tables)
        ):
            table.commit(replace(manifest, notes=notes))
        return replace(shipments_manifest, notes=notes)

    def _with_moves(
        self, day_changes_df: DataFrame, old_months: Collection[str]
    ) -> Manifest:
        """Apply shipment date changes, rewriting only months with affected rows in this table."""
        if not old_months:
            return self._current()
        shipment_ids_df = self.read(old_months).select("shipment_id").distinct()
        matched_changes_df = day_changes_df.join(
            shipment_ids_df, "shipment_id", "left_semi"
        )
        months = _collect_month_partitions(
            matched_changes_df.select(explode(array("old_day", "new_day")))
        )
        joined_df = attach(self.read(months), day_changes_df, "shipment_id", "left")
        day = when(expr(_DAY_CHANGED_CONDITION), col("new_day")).otherwise(col("day"))
        return self._with_months(
            months, joined_df.withColumn("day", day).drop("old_day", "new_day")
        )

    def _shipment_dates(self, folders: Collection[str]) -> DataFrame:
        schema = "shipment_id bigint, shipment_date date"
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )


def _repartition_by_month(dated_df: DataFrame) -> DataFrame:
    """Add ``month`` and rebalance by it: one task per month, or several if the month is large."""
    return dated_df.withColumn("month", month_start("day")).hint("rebalance", "month")


def _collect_month_partitions(days_df: DataFrame) -> set[str]:
    """Return the distinct month partitions of a date column, which are few enough to collect."""
    months_df = days_df.toDF("day").select(month_start("day").cast("string")).distinct()
    return {month or NULL_MONTH_PARTITION for (month,) in months_df.collect()}
