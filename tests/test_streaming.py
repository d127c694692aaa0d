"""Test streaming jobs across restarts. Final results are checked in test_equivalent_sql."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id, xxhash64

from haulscope import jobs
from haulscope.equivalent_sql import equivalent_sql
from haulscope.operators.pruning import build_id_range_filter
from haulscope.schema import DELIVERY_EVENTS
from haulscope.session import using_settings
from haulscope.sources.csv_records import REJECT_COLUMNS
from haulscope.sources.published import Table
from haulscope.streaming.blocks import IDS_PER_BLOCK_CONFIG_KEY
from haulscope.streaming.scans import SCAN_COLUMNS, find_new_transits
from tests.plain_csv_loader import run_reference_load
from tests.support import (
    assert_same_as_sql,
    to_multiset,
    make_csv_lines,
    connect_duckdb,
    add_table_file,
    read_published,
    records,
    stopping_at,
    read_source_rows,
    to_tuples,
    write_tables,
)


def make_scan_events(*rows):
    return records("event_id shipment_id event_type event_timestamp", *rows)


@pytest.mark.parametrize(
    ("job", "table", "committed"),
    [
        (jobs.stream_daily_delays, "daily_delays", True),
        (jobs.stream_orphan_monitor, "orphan_monitor", True),
        (jobs.stream_shipment_tracking, "shipment_tracking", True),
        (jobs.stream_pickup_to_delivery, "journey_ends", False),
        (jobs.stream_stalled_shipments, "stall_alerts", False),
        (jobs.stream_on_time_rate, "on_time_rate", False),
        (jobs.stream_on_time_rate, "current_shipments", False),
    ],
)
def test_restart_after_mid_batch_failure_is_exactly_once(
    spark, awkward, out, job, table, committed
):
    with stopping_at(table, batch_id=1, committed=committed):
        job(spark, awkward, out)
    assert_same_as_sql(
        job(spark, awkward, out), connect_duckdb(awkward), equivalent_sql(job)
    )


def test_deduplication_emits_each_scan_once_across_restart(spark, awkward, out):
    with stopping_at("distinct_scans", batch_id=1, committed=True):
        jobs.stream_dedupe_scans(spark, awkward, out)
    deduplicated_scans = (
        jobs.stream_dedupe_scans(spark, awkward, out).toArrow().to_pylist()
    )
    events = read_source_rows(awkward, "delivery_events")
    assert len(deduplicated_scans) < len(events)
    assert to_multiset(deduplicated_scans, *SCAN_COLUMNS) == dict.fromkeys(
        to_tuples(events, *SCAN_COLUMNS), 1
    )
    assert all(scan in events for scan in deduplicated_scans)
    assert len(list(Path(out).glob("_streams/*/checkpoint/commits/[0-9]"))) == 3


@pytest.mark.parametrize(
    ("job", "table", "per_run"),
    [
        (jobs.stream_dedupe_scans, "distinct_scans", 2),
        (jobs.stream_pickup_to_delivery, "pickup_to_delivery", 1),
    ],
)
def test_append_writes_only_new_rows(spark, tmp_path, out, job, table, per_run):
    for shipment_id in (1, 2):
        events = enumerate(["picked", "delivered"], start=10 * shipment_id)
        rows = make_scan_events(
            *(
                (n, shipment_id, event_type, "2024-01-01 00:00:00")
                for n, event_type in events
            )
        )
        add_table_file(tmp_path, "delivery_events", rows)
        assert job(spark, str(tmp_path), out).count() == shipment_id * per_run
    all_written_df = spark.read.parquet(*map(str, Path(out, table).rglob("*.parquet")))
    assert all_written_df.count() == 2 * per_run


def test_out_of_order_pickup_and_delivery_are_joined_across_runs(spark, tmp_path, out):
    def run_with_scans(*rows):
        add_table_file(tmp_path, "delivery_events", make_scan_events(*rows))
        return sorted(
            to_tuples(jobs.stream_pickup_to_delivery(spark, str(tmp_path), out))
        )

    assert run_with_scans((1, 7, "delivered", "2024-01-31 00:00:00")) == []
    assert run_with_scans((2, 7, "delivered", "2024-01-31 00:00:01")) == []
    assert run_with_scans((3, 7, "picked", "2024-01-01 00:00:00")) == [
        (3, 1, 7, 720 * 3600)
    ]
    assert run_with_scans((4, 7, "picked", "2024-01-31 00:00:01")) == [
        (3, 1, 7, 720 * 3600),
        (4, 2, 7, 0),
    ]


def test_stall_alerts_fire_on_event_time_and_are_retracted_by_late_scans(
    spark, tmp_path, out
):
    def run_with_scan(shipment_id, event_type, day):
        scan = (day, shipment_id, event_type, f"2024-01-{day:02d} 00:00:00")
        add_table_file(tmp_path, "delivery_events", make_scan_events(scan))
        return to_tuples(jobs.stream_stalled_shipments(spark, str(tmp_path), out))

    assert run_with_scan(7, "picked", 1) == []
    assert run_with_scan(8, "delivered", 8) == []
    assert run_with_scan(8, "delivered", 9) == [(7, datetime(2024, 1, 1), None)]
    assert run_with_scan(7, "delivered", 12) == [
        (7, datetime(2024, 1, 1), datetime(2024, 1, 12))
    ]
    assert run_with_scan(7, "in_transit", 5) == []


def test_upsert_retracts_superseded_version_and_ignores_stale_correction(
    spark, tmp_path, out
):
    def make_shipment(month: int, delivery_day: int) -> dict:
        return {
            "shipment_id": 1,
            "shipment_status": "delivered",
            "shipment_date": f"2024-0{month}-01",
            "estimated_delivery": f"2024-0{month}-05",
            "actual_delivery": f"2024-0{month}-0{delivery_day}",
        }

    def run_with_correction(correction_id: int, changed_at: str, shipment: dict):
        correction = shipment | {
            "correction_id": correction_id,
            "changed_at": changed_at,
        }
        add_table_file(tmp_path, "shipment_corrections", [correction])
        source_dir = write_tables(tmp_path, shipments=[make_shipment(1, 3)])
        return to_tuples(jobs.stream_on_time_rate(spark, source_dir, out))

    assert run_with_correction(5, "2024-06-01", make_shipment(2, 9)) == [
        (date(2024, 2, 1), 1, 0, 0.0)
    ]
    assert run_with_correction(9, "2024-05-01", make_shipment(3, 3)) == [
        (date(2024, 2, 1), 1, 0, 0.0)
    ]
    assert run_with_correction(6, "2024-06-01", make_shipment(2, 5)) == [
        (date(2024, 2, 1), 1, 1, 100.0)
    ]


def test_csv_stream_matches_batch_load_after_restart(spark, sample, out):
    lines = [
        row
        for row in read_source_rows(sample, "csv_lines")
        if row["table_name"] == "shipments"
    ]
    source_dir = write_tables(Path(out, "source"), csv_lines=lines[::-1])
    with stopping_at("landed_shipments", batch_id=1):
        jobs.stream_csv_shipments(spark, source_dir, out)
    expected = run_reference_load(lines)
    assert to_multiset(
        jobs.stream_csv_shipments(spark, source_dir, out)
    ) == to_multiset(expected.rows("shipments"))
    quarantine_df = read_published(spark, out, "landed_rejected_lines")
    assert to_multiset(quarantine_df) == to_multiset(expected.rejected, *REJECT_COLUMNS)


def test_late_csv_file_with_lower_file_id_replaces_loaded_row(spark, tmp_path, out):
    def run_with_lines(lines):
        add_table_file(tmp_path, "csv_lines", lines)
        loaded_df = jobs.stream_csv_shipments(spark, str(tmp_path), out)
        return to_tuples(loaded_df, "origin_warehouse_id", "shipment_status")

    header = "shipment_id,origin_warehouse_id,shipment_date"
    later_lines = make_csv_lines(
        900, "shipments", f"{header},shipment_status", "1,90,2024-01-01,"
    )
    assert run_with_lines(make_csv_lines(1, "products", "product_id", "1")) == []
    assert run_with_lines(later_lines) == [(90, None)]
    earlier_lines = make_csv_lines(2, "shipments", header, "1,20,2024-01-01")
    assert run_with_lines(earlier_lines + later_lines) == [(20, "in_transit")]
    quarantine_df = read_published(spark, out, "landed_rejected_lines")
    assert to_tuples(quarantine_df, "file_id", "line_no", "reason") == [
        (900, 2, "duplicate_key")
    ]


def test_accepts_streaming_dataframe_as_source(spark, tmp_path):
    add_table_file(
        tmp_path,
        "delivery_events",
        make_scan_events((1, 7, "picked", None), (2, 7, "failed", None)),
    )
    stream_df = spark.readStream.schema(DELIVERY_EVENTS.struct).parquet(
        f"{tmp_path}/*.parquet"
    )
    tracking_df = jobs.stream_shipment_tracking(spark, {"delivery_events": stream_df})
    assert to_tuples(tracking_df) == [(7, "failed", None, None, 2, False)]


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path, out):
    def wait_for_scans(count: int) -> None:
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline and not job_future.done():
            table = Table(spark, f"{out}/shipment_tracking")
            if table.exists() and to_tuples(table.read(), "event_count") == [(count,)]:
                return
            time.sleep(0.3)
        pytest.fail(f"The table never showed {count} scans.")

    add_table_file(
        tmp_path, "delivery_events", make_scan_events((1, 7, "picked", None))
    )
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            jobs.stream_shipment_tracking, spark, str(tmp_path), out, "1 second"
        )
        try:
            wait_for_scans(1)
            add_table_file(
                tmp_path, "delivery_events", make_scan_events((2, 7, "delivered", None))
            )
            wait_for_scans(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert to_tuples(job_future.result(), "last_event_type") == [("delivered",)]


def test_raises_when_replayed_source_file_has_changed(spark, source, out):
    jobs.stream_daily_delays(spark, source(), out)
    with pytest.raises(ValueError, match="replay of another table"):
        jobs.stream_daily_delays(spark, source(delivery_events=[{}]), out)


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_dedupe_scans,
        jobs.stream_shipment_tracking,
        jobs.stream_pickup_to_delivery,
        jobs.stream_stalled_shipments,
    ],
)
def test_late_and_unknown_ids_read_only_their_own_partitions(
    spark, tmp_path, out, monkeypatch, job
):
    def run_with_deliveries(first_event_id: int, *shipment_ids: int) -> None:
        id_pairs = enumerate(shipment_ids, first_event_id)
        rows = make_scan_events(
            *((*ids, "delivered", "2024-01-01 00:00:00") for ids in id_pairs)
        )
        add_table_file(tmp_path, "delivery_events", rows)
        with using_settings(spark, {IDS_PER_BLOCK_CONFIG_KEY: "100"}):
            job(spark, str(tmp_path), out)

    def spy_read(table: Table, *partitions):
        df = original_read(table, *partitions)
        if table._batch_id is not None:
            row_counts.append(df.count())
        return df

    run_with_deliveries(0, *range(2000))
    row_counts, original_read = [], Table.read
    monkeypatch.setattr(Table, "read", spy_read)
    run_with_deliveries(2000, 5, 1999, 10**9 + 7777)
    # Expect 2 of the 20 ID blocks, possibly plus the row just written for the unknown ID.
    assert max(row_counts) in (200, 201)


def test_id_range_filter_prunes_scan_to_batch_id_ranges(spark, out):
    spark.range(0, 100_000, numPartitions=20).write.parquet(out)
    batch_df = spark.range(99_000, 99_100).union(spark.range(5, 10**12, 10**11))
    filtered_df = spark.read.parquet(out).filter(build_id_range_filter(batch_df, "id"))
    assert len(filtered_df.collect()) == 101
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 10_000
    sparse_ids_df = spark.range(5000).select(xxhash64("id").alias("id"))
    assert (
        sparse_ids_df.filter(build_id_range_filter(sparse_ids_df, "id")).count() == 5000
    )


def test_transit_join_spreads_skewed_shipment_across_partitions(cluster_like):
    events_df = cluster_like.range(6000).selectExpr(
        "id AS event_id",
        "if(id < 2000, 0, id div 2) AS shipment_id",
        "if(id % 2 = 0, 'picked', 'delivered') AS event_type",
        "TIMESTAMP_NTZ '2024-01-01' AS time",
        "true AS is_new",
    )
    partition_sizes = dict(
        find_new_transits(events_df).groupBy(spark_partition_id()).count().collect()
    ).values()
    assert sum(partition_sizes) == 1000**2 + 2000 and max(
        partition_sizes
    ) < 0.3 * sum(partition_sizes)


def test_cleanup_deletes_only_superseded_files_written_by_current_run(
    spark, tmp_path, out, monkeypatch
):
    def run_with_events(*event_ids: int) -> Table:
        for event_id in event_ids:
            add_table_file(
                tmp_path,
                "delivery_events",
                make_scan_events((event_id, 7, "picked", None)),
            )
        jobs.stream_shipment_tracking(spark, str(tmp_path), out)
        return Table(spark, f"{out}/shipment_tracking")

    monkeypatch.setattr("haulscope.streaming.runner.BATCHES_KEPT", 0)
    previous_table = run_with_events(1)
    table = run_with_events(2, 3, 4)
    data_dirs = {str(file.parent) for file in Path(table.path).rglob("*.parquet")}
    assert data_dirs == {*previous_table.folders(), *table.folders()}
    assert to_tuples(table.read(), "event_count") == [(4,)]
