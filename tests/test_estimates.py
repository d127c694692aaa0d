"""Tests that approximate and sampled results stay within their stated error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from haulscope import jobs
from tests.support import (
    to_multiset,
    connect_duckdb,
    get_sample_data_path,
    read_source_rows,
    to_tuples,
)


@pytest.fixture(params=["sf0.1", "awkward", "empty"])
def folder(request):
    name = request.param
    return (
        get_sample_data_path(name) if name == "sf0.1" else request.getfixturevalue(name)
    )


def test_active_customers(spark, folder):
    customer_types = dict(
        to_tuples(read_source_rows(folder, "customers"), "customer_id", "customer_type")
    )
    customer_ids_by_group = defaultdict(list)
    for order in read_source_rows(folder, "customer_orders"):
        customer_id = order["customer_id"]
        order_date = order["order_date"]
        for period in (
            (f"{order_date:%Y-%m}", f"{order_date:%Y}", "all")
            if customer_id in customer_types
            else ()
        ):
            customer_ids_by_group[customer_types[customer_id], period].append(
                customer_id
            )

    estimates = to_tuples(jobs.approx_active_customers(spark, folder))
    assert sorted(row[:3] for row in estimates) == sorted(
        (*k, len(v)) for k, v in customer_ids_by_group.items()
    )
    for customer_type, period, _, estimate in estimates:
        assert estimate == pytest.approx(
            len(set(customer_ids_by_group[customer_type, period])), rel=0.05, abs=2
        )


def test_cost_percentiles(spark, folder):
    costs = defaultdict(list)
    for row in read_source_rows(folder, "shipments"):
        if None not in (row["carrier"], row["shipment_cost"]):
            costs[row["carrier"], row["shipment_date"].replace(day=1)].append(
                row["shipment_cost"]
            )

    estimates = to_tuples(jobs.approx_cost_percentiles(spark, folder))
    assert sorted(row[:3] for row in estimates) == sorted(
        (*k, len(v)) for k, v in costs.items()
    )
    for carrier, month, count, *values in estimates:
        group_costs = costs[carrier, month]
        assert values == sorted(values) and set(values) <= set(group_costs)
        for quantile, value in zip((0.5, 0.95, 0.99), values):
            assert (
                sum(cost < value for cost in group_costs) <= (quantile + 0.005) * count
            )
            assert (
                sum(cost <= value for cost in group_costs) >= (quantile - 0.005) * count
            )


def assert_frequent_products(estimates, exact_counts: Counter) -> None:
    total = exact_counts.total()
    reported_ids = {product_id for product_id, _, _ in estimates}
    assert {
        product_id
        for product_id, count in exact_counts.items()
        if count >= 0.002 * total
    } <= reported_ids
    for product_id, estimate, reported_total in estimates:
        assert reported_total == total and exact_counts[product_id] >= 0.001 * total
        assert abs(estimate - exact_counts[product_id]) <= 0.0005 * total


def test_frequent_products(spark, folder):
    exact_counts = Counter(
        row["product_id"] for row in read_source_rows(folder, "shipment_items")
    )
    assert_frequent_products(
        to_tuples(jobs.approx_frequent_products(spark, folder)), exact_counts
    )


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    items_df = spark.range(0, 600_000, numPartitions=3).selectExpr(
        "id AS shipment_item_id",
        "id AS shipment_id",
        "CASE WHEN id % 500 = 1 THEN -1 WHEN id < 590 THEN -2 WHEN id % 3 = 0 THEN -3 ELSE id END"
        " AS product_id",
        "1 AS quantity",
        "'good' AS condition_on_arrival",
    )
    estimates = to_tuples(
        jobs.approx_frequent_products(spark, {"shipment_items": items_df})
    )
    assert_frequent_products(
        estimates, Counter(items_df.toArrow()["product_id"].to_pylist())
    )


def test_weighted_sample(spark, folder):
    shipments = read_source_rows(folder, "shipments")
    billed = {
        row["shipment_id"]: row for row in shipments if (row["shipment_cost"] or 0) > 0
    }
    sampled = to_tuples(jobs.weighted_shipment_sample(spark, folder))
    assert sorted(row[0] for row in sampled) == list(
        range(1, math.ceil(len(billed) / 10) + 1)
    )
    assert all(
        billed[shipment_id]["shipment_cost"] == cost for _, shipment_id, cost in sampled
    )

    for key_fn in (
        lambda row: row["carrier"],
        lambda row: row["shipment_date"].replace(day=1),
        lambda row: row["shipment_cost"].adjusted(),
    ):
        spend = Counter()
        for row in billed.values():
            spend[key_fn(row)] += float(row["shipment_cost"])
        sample_counts = Counter(
            key_fn(billed[shipment_id]) for _, shipment_id, _ in sampled
        )
        for group in spend:
            share = spend[group] / spend.total()
            expected_count = len(sampled) * share
            assert abs(sample_counts[group] - expected_count) <= 3 + 5 * math.sqrt(
                expected_count * (1 - share)
            )


def test_sampled_quality_rates(spark, folder):
    exact_result = connect_duckdb(folder).sql("""
        SELECT count(*) AS total,
               avg((carrier IS NULL)::INT) AS null_carrier,
               avg((shipment_id NOT IN (SELECT shipment_id FROM delivery_events))::INT)
                   AS missing_events,
               avg(ifnull(try_strptime(actual_delivery, '%Y-%m-%d') < shipment_date, false)::INT)
                   AS impossible_date,
               avg((shipment_id IN (SELECT shipment_id FROM shipment_items
                                    ANTI JOIN products USING (product_id)))::INT) AS has_orphan_item
        FROM shipments
        """)
    (exact_rates,) = exact_result.to_arrow_table().to_pylist()
    total = exact_rates.pop("total")
    estimates = to_tuples(jobs.sampled_quality_rates(spark, folder))
    assert to_multiset(jobs.sampled_quality_rates(spark, folder)) == Counter(estimates)
    assert sorted(row[0] for row in estimates) == sorted(exact_rates)
    for name, reported_total, sample_size, estimate in estimates:
        assert (
            reported_total == total
            and abs(sample_size - total / 10) <= 1.5 * math.sqrt(total) + 1
        )
        if sample_size == 0:
            assert estimate is None
        else:
            rate = exact_rates[name]
            assert abs(estimate - rate) <= 3 / sample_size + 5 * math.sqrt(
                rate * (1 - rate) / sample_size
            )
