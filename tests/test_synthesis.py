from collections import Counter
from itertools import groupby
from math import sqrt
from operator import itemgetter

import pytest
from pyspark.sql.functions import rand

from haulscope import jobs
from haulscope.plans.synthesis.dataset import MASTER_TABLES
from haulscope.schema import SOURCE_TABLES
from haulscope.sources.catalog import read_source_tables
from tests.support import to_multiset, read_published, read_source_rows, to_tuples


@pytest.fixture(scope="module")
def generated(spark, sample, tmp_path_factory):
    """Generate a dataset and return its report, directory and table rows sorted by primary key."""
    output_dir = tmp_path_factory.mktemp("generated")
    report = to_tuples(jobs.generate_test_dataset(spark, sample, str(output_dir)))
    tables = read_source_tables(spark, dataset_dir := f"{output_dir}/test_dataset")
    rows = {
        name: tables[name].toArrow().sort_by(SOURCE_TABLES[name].key).to_pylist()
        for name in tables
    }
    return report, dataset_dir, rows


def test_detected_defect_rates_match_injected_rates(generated):
    report, _, _ = generated
    assert len(report) == 12
    for name, bad_count, total, rate in report:
        assert abs(bad_count - total * rate) <= 3 + 5 * sqrt(
            total * rate * (1 - rate)
        ), name


def test_row_counts_primary_keys_and_referential_integrity(spark, sample, generated):
    _, dataset_dir, rows = generated
    customer_count = len(rows["customers"])
    assert [len(table) / customer_count for table in rows.values()][3:8] == [
        0.5,
        10,
        16,
        10,
        40,
    ]
    for name, table in SOURCE_TABLES.items():
        if name in MASTER_TABLES:
            assert to_multiset(rows[name]) == to_multiset(
                read_source_rows(sample, name)
            )
        else:
            assert [row[table.key] for row in rows[name]] == list(
                range(1, len(rows[name]) + 1)
            )
    assert len(to_multiset(rows["shipment_items"], "shipment_id")) == len(
        rows["shipments"]
    )
    dangling_df = jobs.dangling_reference_audit(spark, dataset_dir).filter(
        "orphan_rows > 0"
    )
    assert to_tuples(dangling_df, "reference_name") == [("shipment_items.product_id",)]
    audit_df = jobs.text_date_audit(spark, dataset_dir)
    invalid_dates_df = audit_df.filter(
        "null_count + empty_count + unreadable_count > 0"
    )
    assert set(to_tuples(invalid_dates_df, "column_name")) <= {
        ("operational_since",),
        ("create_date",),
    }


def test_shipments_follow_planning_rules(spark, generated):
    _, dataset_dir, _ = generated
    assert jobs.freight_cost_audit(spark, dataset_dir).isEmpty()
    assert (
        jobs.estimate_transit_dates(spark, dataset_dir)
        .filter("NOT promise_in_window")
        .isEmpty()
    )
    plan = to_tuples(jobs.seasonal_order_plan(spark, dataset_dir))
    assert len(plan) == 1461 and all(
        abs(planned - actual) < 1.01 for *_, planned, actual in plan
    )
    for _, planned, _, actual in to_tuples(
        jobs.warehouse_throughput_shares(spark, dataset_dir)
    ):
        assert actual == pytest.approx(planned, abs=0.01)


def test_orders_skew_toward_b2b_and_link_to_shipments_in_date_order(generated):
    _, _, rows = generated
    orders = rows["customer_orders"]
    customer_types = dict(to_tuples(rows["customers"], "customer_id", "customer_type"))
    orders_per_customer = Counter(order["customer_id"] for order in orders)
    b2b_order_count = sum(
        count
        for key, count in orders_per_customer.items()
        if customer_types[key] == "B2B"
    )
    assert b2b_order_count / len(orders) == pytest.approx(0.7, abs=0.02)
    assert max(orders_per_customer.values()) > 0.05 * len(orders)

    shipped_order_ids = {
        row["order_id"]
        for row in orders
        if row["order_status"] in ("delivered", "shipped")
    }
    links = to_tuples(rows["order_shipments"], "order_id", "shipment_id")
    assert dict(links).keys() <= shipped_order_ids
    assert len(dict(links)) / len(shipped_order_ids) == pytest.approx(0.9, abs=0.02)
    shipments = rows["shipments"]
    date_pairs = [
        (orders[o - 1]["order_date"], shipments[s - 1]["shipment_date"])
        for o, s in links
    ]
    assert all(list(dates) == sorted(dates) for dates in zip(*date_pairs))


def test_events_are_chronological_and_final_event_matches_shipment_status(generated):
    _, _, rows = generated
    for shipment_id, events in groupby(
        rows["delivery_events"], itemgetter("shipment_id")
    ):
        event_types, timestamps = zip(
            *to_tuples(events, "event_type", "event_timestamp")
        )
        is_failed_or_returned = rows["shipments"][shipment_id - 1][
            "shipment_status"
        ] in ("failed", "returned")
        assert (event_types[0], event_types[-1]) == (
            "picked",
            "failed" if is_failed_or_returned else "delivered",
        )
        assert 2 <= len(timestamps) <= 5 and list(timestamps) == sorted(set(timestamps))


def test_generation_is_deterministic_regardless_of_row_order_and_partitioning(
    spark, source, tmp_path
):
    master_tables = read_source_tables(
        spark, source(**dict.fromkeys(MASTER_TABLES, [{}] * 5))
    )
    shuffled_tables = {
        name: df.orderBy(rand(1)).repartition(3) for name, df in master_tables.items()
    }
    for name, tables in {"first": master_tables, "second": shuffled_tables}.items():
        jobs.generate_test_dataset(
            spark, tables, f"{tmp_path}/{name}", {"shipments": 7}
        )
    for table in SOURCE_TABLES:
        first, second = (
            to_multiset(read_published(spark, tmp_path / name / "test_dataset", table))
            for name in ("first", "second")
        )
        assert first and first == second
    row_counts_df = read_published(spark, tmp_path / "first", "test_dataset_sizes")
    assert ("shipments", 7, 7, False) in to_tuples(row_counts_df)


def test_rejects_empty_master_tables(spark, empty):
    with pytest.raises(ValueError, match="empty warehouses"):
        jobs.generate_test_dataset(spark, empty)
