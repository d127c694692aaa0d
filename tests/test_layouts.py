"""Fact table maintenance: layout preservation, co-partitioned details and minimal rewrites."""

from datetime import date
from pathlib import Path
from shutil import copytree

import pytest

from haulscope import jobs
from haulscope.plans.storage.by_month import read_facts_between, read_facts_on_days
from haulscope.schema import FACT_TABLES, SHIPMENT_DETAILS
from haulscope.session import run_concurrently, using_settings
from haulscope.sources.catalog import read_table
from haulscope.sources.integrity import IntegrityError
from haulscope.sources.published import Table
from tests.support import (
    to_multiset,
    make_csv_lines,
    add_table_file,
    get_query_plan,
    read_published,
    records,
    stopping_at,
    to_tuples,
    write_tables,
)
from tests.test_storage import NO_AQE_CONF, get_scan_metric

SHIPMENT_DATE_COLUMNS = "shipment_id shipment_date"
SHIPMENT_DATES = {1: "2024-01-10", 2: "2024-02-10", 3: "2024-03-10", 4: "2024-04-10"}
# Shipment 4 has no detail rows, and the row for shipment 9 is an orphan.
DETAIL_ROWS = records("shipment_id", (1,), (1,), (2,), (3,), (9,))


@pytest.fixture(scope="module")
def stores(spark, tmp_path_factory) -> Path:
    base_dir = tmp_path_factory.mktemp("stores")
    detail_tables = dict.fromkeys(SHIPMENT_DETAILS, DETAIL_ROWS)
    plain_dir = write_tables(
        base_dir / "plain",
        shipments=records(SHIPMENT_DATE_COLUMNS, *SHIPMENT_DATES.items()),
        **detail_tables,
    )
    jobs.store_facts_by_month(spark, plain_dir, f"{base_dir}/by_month")
    jobs.store_and_trace_orders(spark, plain_dir, f"{base_dir}/by_shipment")
    for name in ("shipments", "delivery_events"):
        jobs.write_checked_table(
            spark, plain_dir, plain_dir, table_name=name, mode="replace"
        )
    return base_dir


@pytest.fixture
def by_month(stores, tmp_path) -> str:
    return str(copytree(stores / "by_month", tmp_path / "by_month"))


def assert_details_copartitioned_with_shipments(spark, store_dir: str) -> None:
    shipment_dates = dict(
        to_tuples(
            read_table(spark, store_dir, "shipments"), *SHIPMENT_DATE_COLUMNS.split()
        )
    )
    for name in ("shipments", *SHIPMENT_DETAILS):
        for shipment_id, day, month in to_tuples(
            read_published(spark, store_dir, name), "shipment_id", "day", "month"
        ):
            assert (day, month) == (
                shipment_dates.get(shipment_id),
                day and day.replace(day=1),
            ), name


def folders(spark, store_dir: str) -> set[str]:
    return {
        folder
        for name in FACT_TABLES
        for folder in Table(spark, f"{store_dir}/{name}").folders()
    }


def test_maintenance_preserves_layout_and_results_match_across_layouts(
    cluster_like, awkward, tmp_path
):
    spark = cluster_like

    def run_maintenance(layout_job) -> str:
        store_dir = str(
            copytree(awkward, tmp_path / getattr(layout_job, "__name__", "plain"))
        )
        if layout_job:
            layout_job(spark, store_dir, store_dir)
        jobs.upsert_shipment_corrections(spark, store_dir, store_dir)
        jobs.backfill_shipment_weights(spark, store_dir, store_dir)
        jobs.merge_tracking_status(spark, store_dir, store_dir)
        jobs.renumber_events(spark, store_dir, store_dir)
        jobs.merge_duplicate_skus(spark, store_dir, store_dir)
        return store_dir

    layout_jobs = [None, jobs.store_facts_by_month, jobs.store_and_trace_orders]
    plain, by_month, by_shipment = run_concurrently(spark, run_maintenance, layout_jobs)
    for name in FACT_TABLES:
        rows = [
            to_multiset(read_table(spark, store_dir, name))
            for store_dir in (plain, by_month, by_shipment)
        ]
        assert rows[0] == rows[1] == rows[2], name
    assert_details_copartitioned_with_shipments(spark, by_month)
    assert "hashpartitioning(shipment_id" in get_query_plan(
        jobs.delay_rate_monthly(spark, plain)
    )
    assert "hashpartitioning(shipment" not in get_query_plan(
        jobs.delay_rate_monthly(spark, by_shipment)
    )


def test_corrections_rewrite_only_changed_month_partitions(spark, source, by_month):
    corrections = records(
        SHIPMENT_DATE_COLUMNS, (1, "2024-02-20"), (4, "2024-04-11"), (9, "2024-06-01")
    )
    source_dir = source(shipment_corrections=corrections)
    folders_before = folders(spark, by_month)
    report_df = jobs.correct_facts_by_month(spark, source_dir, by_month)
    assert sorted(
        to_tuples(report_df.filter("table_name = 'shipment_items'").drop("table_name"))
    ) == [
        (date(2024, 2, 1), 3, date(2024, 2, 10), date(2024, 2, 20), True),
        (date(2024, 3, 1), 1, date(2024, 3, 10), date(2024, 3, 10), False),
        (date(2024, 6, 1), 1, date(2024, 6, 1), date(2024, 6, 1), True),
    ]
    folders_after = folders(spark, by_month)
    assert [Path(folder).name for folder in folders_before & folders_after] == [
        "month=2024-03-01"
    ] * 4
    assert_details_copartitioned_with_shipments(spark, by_month)

    assert (
        jobs.correct_facts_by_month(spark, source_dir, by_month)
        .filter("rewritten")
        .isEmpty()
    )
    assert folders(spark, by_month) == folders_after

    facts_in_range = read_facts_between(
        spark, by_month, date(2024, 2, 15), date(2024, 3, 31)
    )
    assert to_multiset(facts_in_range["delivery_events"], "shipment_id") == {
        (1,): 2,
        (3,): 1,
    }
    days_df = spark.range(2).selectExpr("date_add(DATE '2024-02-10', int(id) * 29)")
    with using_settings(spark, NO_AQE_CONF):
        items_df = read_facts_on_days(spark, by_month, days_df)["shipment_items"]
        assert get_scan_metric(items_df, "numFiles") == 2 < len(items_df.inputFiles())


def test_next_write_repairs_detail_partitions_after_interrupted_write(
    spark, source, by_month
):
    def write_shipments(*shipments: tuple) -> None:
        source_dir = source(shipments=records(SHIPMENT_DATE_COLUMNS, *shipments))
        jobs.write_checked_table(spark, source_dir, by_month, table_name="shipments")

    with stopping_at("shipments"):
        write_shipments((1, "2024-09-09"))
    assert read_table(spark, by_month, "shipment_items").count() == len(DETAIL_ROWS)
    write_shipments((2, "2024-10-10"))
    assert_details_copartitioned_with_shipments(spark, by_month)


def test_details_of_deleted_shipments_move_to_null_partition(spark, source, by_month):
    jobs.write_checked_table(
        spark, source(), by_month, table_name="shipments", mode="replace"
    )
    assert to_multiset(read_published(spark, by_month, "delivery_events"), "month") == {
        (None,): len(DETAIL_ROWS)
    }


def test_full_refresh_partitions_details_by_newly_loaded_shipments(
    spark, source, by_month
):
    shipments_csv = ["shipment_id,origin_warehouse_id,shipment_date", "1,1,2023-07-07"]
    events_csv = ["event_id,shipment_id,event_type", "1,1,picked", "2,2,picked"]
    lines = make_csv_lines(1, "shipments", *shipments_csv) + make_csv_lines(
        2, "delivery_events", *events_csv
    )
    jobs.load_csv_full_refresh(spark, source(csv_lines=lines), by_month)
    events_df = read_published(spark, by_month, "delivery_events")
    assert dict(to_tuples(events_df, "event_id", "month")) == {
        1: date(2023, 7, 1),
        2: None,
    }


@pytest.mark.parametrize("layout", ["by_month", "by_shipment"])
def test_rejected_write_does_not_add_or_move_files(
    spark, source, stores, tmp_path, layout
):
    store_dir = str(copytree(stores / layout, tmp_path / layout))
    paths_before = set(Path(store_dir).rglob("*"))
    invalid_rows = records(
        f"{SHIPMENT_DATE_COLUMNS} carrier",
        (1, "2024-08-08", "x" * 31),
        (1, "2024-09-09", None),
    )
    with pytest.raises(IntegrityError) as exc_info:
        jobs.write_checked_table(
            spark, source(shipments=invalid_rows), store_dir, table_name="shipments"
        )
    assert exc_info.value.violations == {
        "max_length:carrier": 1,
        "unique:shipment_id": 2,
    }
    assert set(Path(store_dir).rglob("*")) == paths_before


@pytest.mark.parametrize("layout", ["plain", "by_month", "by_shipment"])
def test_inserts_are_append_only_until_compaction(
    cluster_like, source, stores, out, layout
):
    spark = cluster_like
    store_dir = copytree(stores / layout, out)

    def insert_events(*events: tuple) -> None:
        source_dir = source(delivery_events=records("event_id shipment_id", *events))
        jobs.write_checked_table(
            spark, source_dir, store_dir, table_name="delivery_events", mode="insert"
        )

    def assert_rows_and_layout_intact() -> None:
        events_df = read_table(spark, store_dir, "delivery_events")
        assert to_multiset(events_df, "shipment_id") == {
            (1,): 3,
            (2,): 1,
            (3,): 1,
            (4,): 1,
            (9,): 1,
        }
        plan = get_query_plan(jobs.delay_rate_monthly(spark, store_dir))
        assert ("hashpartitioning(shipment_id" in plan) == (layout != "by_shipment")
        assert to_tuples(
            jobs.quality_missing_events(spark, store_dir), "missing_count"
        ) == [(0,)]
        if layout == "by_month":
            assert_details_copartitioned_with_shipments(spark, store_dir)

    insert_events((6, 1), (7, 4))
    with pytest.raises(IntegrityError, match=r"unique:event_id \(2 rows\)"):
        insert_events((7, 2), (8, 2))
    assert_rows_and_layout_intact()
    files = Path(store_dir, "delivery_events").rglob("*.parquet")
    assert spark.read.parquet(*map(str, files)).count() == len(DETAIL_ROWS) + 2

    for expected in ([("2024-01-01" if layout == "by_month" else "", 2)], []):
        report_df = jobs.compact_table(
            spark, store_dir, table_name="delivery_events", max_folders=1
        )
        assert to_tuples(report_df) == expected
    assert_rows_and_layout_intact()


def test_late_arriving_shipment_repartitions_its_orphaned_details(
    spark, source, by_month
):
    for shipments in ([], records(SHIPMENT_DATE_COLUMNS, (9, "2024-01-31"))):
        source_dir = source(shipments=shipments)
        jobs.write_checked_table(
            spark, source_dir, by_month, table_name="shipments", mode="insert"
        )
    assert (
        read_published(spark, by_month, "shipment_items")
        .filter("month IS NULL")
        .isEmpty()
    )
    assert_details_copartitioned_with_shipments(spark, by_month)


def test_stream_resumes_after_table_compaction(cluster_like, tmp_path, out):
    def run_stream(*events: tuple) -> list[tuple]:
        add_table_file(
            tmp_path, "delivery_events", records("event_id shipment_id", *events)
        )
        deduplicated_df = jobs.stream_dedupe_scans(cluster_like, str(tmp_path), out)
        return sorted(to_tuples(deduplicated_df, "event_id", "shipment_id"))

    run_stream((1, 1), (2, 101))
    run_stream((3, 2))
    report_df = jobs.compact_table(
        cluster_like, out, table_name="distinct_scans", max_folders=1
    )
    assert to_tuples(report_df) == [("0", 2)]
    assert len(Table(cluster_like, f"{out}/distinct_scans").folders()) == 2
    assert run_stream((4, 1), (5, 2), (6, 3)) == [(1, 1), (2, 101), (3, 2), (6, 3)]
