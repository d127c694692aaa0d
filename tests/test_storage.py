"""The facts stored by shipment and by month: equal rows, fewer shuffles and fewer files read."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from haulscope import jobs
from haulscope.equivalent_sql import equivalent_sql
from haulscope.plans.storage.by_month import read_facts_between, read_facts_on_days
from haulscope.plans.storage.by_shipment import (
    BUCKETED_TABLES,
    _read_journeys,
    get_shipment_records,
)
from haulscope.schema import FACT_TABLES
from haulscope.session import run_concurrently, using_settings
from haulscope.sources.catalog import read_table, read_source_tables
from tests.support import (
    assert_same_as_sql,
    to_multiset,
    connect_duckdb,
    get_largest_partition_share,
    get_query_plan,
    records,
    read_source_rows,
    to_tuples,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Without adaptive execution, the scans and their metrics are plain leaves of the plan.
NO_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}
SHIPMENT_PANELS = [
    jobs.delivery_time_by_carrier_route,
    jobs.delay_reasons_by_route,
    jobs.delay_rate_monthly,
    jobs.fulfillment_trend_monthly,
    jobs.quality_missing_events,
]


@pytest.fixture(scope="module")
def by_shipment(spark, awkward, tmp_path_factory) -> str:
    store = f"{tmp_path_factory.mktemp('by_shipment')}/it's a store"
    jobs.store_and_trace_orders(spark, awkward, store)
    return store


@pytest.fixture(scope="module")
def by_month(spark, awkward, tmp_path_factory) -> str:
    store = str(tmp_path_factory.mktemp("by_month"))
    jobs.store_facts_by_month(spark, awkward, store)
    return store


def get_scan_metric(rows, name: str) -> int:
    rows.collect()
    scan = rows._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply(name).value()


def filter_rows_by_day(folder: str, name: str, is_wanted) -> list[dict]:
    days = {
        row["shipment_id"]: row["shipment_date"]
        for row in read_source_rows(folder, "shipments")
    }
    rows = read_source_rows(folder, name)
    dated = (
        (row, row.get("order_date") or days.get(row["shipment_id"])) for row in rows
    )
    return [row for row, day in dated if day and is_wanted(day)]


@pytest.mark.parametrize("store", ["by_shipment", "by_month"])
def test_a_store_gives_back_all_nine_tables(spark, awkward, store, request):
    for name, rows in read_source_tables(spark, request.getfixturevalue(store)).items():
        assert to_multiset(rows) == to_multiset(read_source_rows(awkward, name)), name
    assert not any(
        table.name.startswith("haulscope_") for table in spark.catalog.listTables()
    )


def test_facts_stored_by_shipment_are_combined_without_a_shuffle(
    spark, awkward, by_shipment
):
    def compare(panel) -> None:
        assert "hashpartitioning(shipment_id" in get_query_plan(panel(spark, awkward))
        rows = panel(spark, by_shipment)
        assert "hashpartitioning(shipment_id" not in get_query_plan(
            rows
        ), panel.__name__
        assert_same_as_sql(rows, connect_duckdb(awkward), equivalent_sql(panel))

    with using_settings(spark, NO_BROADCAST_CONF):
        run_concurrently(spark, compare, SHIPMENT_PANELS)
        plan = get_query_plan(jobs.trace_orders(spark, by_shipment))
    assert "SortMergeJoin" in plan and "hashpartitioning(shipment_id" not in plan


def test_one_shipment_is_read_from_one_bucket(spark, awkward, by_shipment):
    with using_settings(
        spark, NO_AQE_CONF | {"spark.sql.parquet.filterPushdown": "false"}
    ):
        for name, rows in get_shipment_records(spark, by_shipment, 3).items():
            everything = read_table(spark, awkward, name)
            bucket = everything.filter("pmod(hash(shipment_id), 8) = pmod(hash(3L), 8)")
            assert get_scan_metric(rows, "numOutputRows") == bucket.count()
            assert to_multiset(rows) == to_multiset(
                everything.filter("shipment_id = 3")
            )
    listed = jobs.look_up_shipment(spark, by_shipment, shipment_id=3)
    assert set(to_multiset(listed, "table_name")) == {
        (name,) for name in BUCKETED_TABLES
    }


def test_a_shipment_with_a_third_of_the_scans_is_traced_on_many_tasks(
    cluster_like, by_shipment
):
    assert get_largest_partition_share(_read_journeys(cluster_like, by_shipment)) < 0.3


def test_a_range_of_days_lists_and_reads_only_its_months(spark, awkward, by_month):
    first, last = date(2024, 1, 31), date(2024, 2, 10)
    source = read_facts_between(spark, by_month, first, last)
    for name in FACT_TABLES:
        months = {Path(file).parent.name for file in source[name].inputFiles()}
        assert months == {"month=2024-01-01", "month=2024-02-01"}
        assert to_multiset(source[name]) == to_multiset(
            filter_rows_by_day(awkward, name, lambda d: first <= d <= last)
        )
    assert read_facts_between(spark, by_month, last, first)["shipments"].isEmpty()

    with using_settings(spark, NO_AQE_CONF):
        january = read_facts_between(spark, by_month, date(2024, 1, 1), first)
        rates = jobs.on_time_rate_monthly(spark, january)
        assert get_scan_metric(rates, "numPartitions") == 1
    all_months = jobs.on_time_rate_monthly(spark, awkward)
    assert to_multiset(rates) == to_multiset(all_months.filter("month = '2024-01-01'"))


def test_days_that_a_query_finds_prune_the_months_while_it_runs(
    spark, awkward, by_month
):
    days = spark.range(2).selectExpr("date_add(DATE '2023-12-24', int(id) * 70)")
    with using_settings(spark, NO_AQE_CONF):
        items = read_facts_on_days(spark, by_month, days)["shipment_items"]
        assert "dynamicpruning" in get_query_plan(items)
        assert get_scan_metric(items, "numFiles") == 2 < len(items.inputFiles())
    wanted = {date(2023, 12, 24), date(2024, 3, 3)}
    assert (
        to_multiset(items)
        == to_multiset(
            filter_rows_by_day(awkward, "shipment_items", wanted.__contains__)
        )
        != {}
    )


def test_peak_days_count_whole_shipments_and_read_only_their_months(spark, source, out):
    days = ["2024-01-31"] * 2 + ["2024-03-01"] * 2 + ["2024-01-30"]
    folder = source(
        shipments=[{"shipment_date": day} for day in days],
        customer_orders=[{"order_date": day} for day in days[1:]],
        order_shipments=records(
            "order_id shipment_id", (7, 1), (7, 1), (7, 2), (8, 2), (9, 3)
        ),
        shipment_items=records(
            "shipment_id quantity condition_on_arrival",
            *[(1, 5, None), (2, 3, "missing"), (2, -9, "damaged")],
            *[(3, 50, "good"), (5, 70, "good")],
        ),
        delivery_events=records(
            "shipment_id event_type delay_reason event_timestamp",
            *[(1, "failed", "weather", "2024-03-01 10:00:00")] * 2,
            *[(shipment_id, "picked", None, None) for shipment_id in (2, 3, 99)],
        ),
    )
    assert to_tuples(jobs.review_peak_days(spark, folder, out, top=2)) == [
        (date(2024, 1, 31), 2, 1, 2, 8, 3, 2, 1, 1),
        (date(2024, 3, 1), 2, 2, 1, 50, 0, 1, 0, 0),
    ]

    with using_settings(spark, NO_AQE_CONF | NO_BROADCAST_CONF):
        busiest = jobs.review_peak_days(spark, out, top=1)
        assert [row.day for row in busiest.collect()] == [date(2024, 1, 31)]
    leaves = busiest._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = [leaves.apply(index).metrics() for index in range(leaves.size())]
    months = [
        of.apply("numPartitions").value()
        for of in metrics
        if of.contains("numPartitions")
    ]
    assert months == [1, 1, 1, 1]
    assert any(f"{out}/shipment_items/" in file for file in busiest.inputFiles())


def test_a_folder_that_is_not_stored_by_month_is_refused(spark, by_shipment):
    with pytest.raises(ValueError, match="not stored by month"):
        jobs.dashboard_between(
            spark, by_shipment, first_day=date.min, last_day=date.max
        )


@pytest.mark.parametrize(
    "job", [jobs.store_and_trace_orders, jobs.store_facts_by_month]
)
def test_a_stop_leaves_all_previous_tables_and_a_rerun_replaces_them(
    spark, source, out, job
):
    def sizes() -> list[int]:
        return [
            read_table(spark, out, name).count()
            for name in ("shipments", "delivery_events")
        ]

    def facts(count: int) -> dict:
        folder = source(shipments=[{}] * count, delivery_events=[{}] * count)
        return {name: read_table(spark, folder, name) for name in FACT_TABLES}

    job(spark, facts(1), out)
    later = facts(2)
    doomed = later["delivery_events"].filter(
        "if(event_id = 2, raise_error('stop'), true)"
    )
    with pytest.raises(PySparkException, match="stop"):
        job(spark, later | {"delivery_events": doomed}, out)
    assert sizes() == [1, 1]
    job(spark, later, out)
    assert sizes() == [2, 2]
