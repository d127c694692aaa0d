from collections import Counter

from haulscope import jobs
from haulscope.operators.matching import match_first_come
from tests.support import (
    get_largest_partition_share,
    get_query_plan,
    records,
    get_sample_data_path,
    read_source_rows,
    to_tuples,
)


def compute_reference_matches(folder: str) -> dict[int, int | None]:
    pairs = set(
        to_tuples(
            read_source_rows(folder, "order_shipments"), "shipment_id", "order_id"
        )
    )
    capacities = Counter(shipment_id for shipment_id, _ in pairs)
    assigned_counts = Counter()
    matches = {}
    orders = read_source_rows(folder, "customer_orders")
    shipments = read_source_rows(folder, "shipments")
    departures = sorted(
        to_tuples(shipments, "shipment_date", "shipment_id", "origin_warehouse_id")
    )
    columns = ["order_date", "order_id", "fulfillment_warehouse_id", "order_status"]
    for order_date, order_id, warehouse_id, status in sorted(
        to_tuples(orders, *columns)
    ):
        if status in ("delivered", "shipped"):
            candidates = (
                n
                for ship_date, n, origin in departures
                if origin == warehouse_id and ship_date >= order_date
            )
            matches[order_id] = next(
                (n for n in candidates if assigned_counts[n] < (capacities[n] or 1)),
                None,
            )
            assigned_counts[matches[order_id]] += 1
    return matches


def test_matching_equals_sequential_fifo_reference(cluster_like, awkward):
    for folder in (awkward, get_sample_data_path("sf0.001")):
        rows = (
            jobs.match_orders_to_departures(cluster_like, folder).toArrow().to_pylist()
        )
        expected = sorted(compute_reference_matches(folder).items())
        assert sorted(to_tuples(rows, "order_id", "shipment_id")) == expected
        assert min(row["wait_days"] for row in rows if row["outcome"] == "matched") >= 0


def test_orders_cannot_use_capacity_of_earlier_departures(spark, source):
    orders = [(f"2024-01-0{day}", 1, "shipped") for day in (2, 2, 2, 5, 5)]
    orders += [("2024-01-01", None, "delivered"), ("2024-01-01", 1, "cancelled")]
    folder = source(
        customer_orders=records(
            "order_date fulfillment_warehouse_id order_status", *orders
        ),
        shipments=[{"shipment_date": f"2024-01-0{day}"} for day in (1, 2, 4, 9)],
        order_shipments=records(
            "shipment_id order_id", (2, 8), (2, 9), (2, 9), (3, 8), (3, 9)
        ),
    )
    matched_df = jobs.match_orders_to_departures(spark, folder)
    assert sorted(
        to_tuples(matched_df, "order_id", "shipment_id", "wait_days", "outcome")
    ) == [
        (1, 2, 0, "matched"),
        (2, 2, 0, "matched"),
        (3, 3, 2, "matched"),
        (4, 4, 4, "matched"),
        (5, None, None, "no_shipment"),
        (6, None, None, "no_warehouse"),
    ]


def test_matching_distributes_skewed_key_across_partitions(cluster_like):
    requests_df = cluster_like.range(9000).selectExpr(
        "id AS request_id", "1 AS group", "1 AS day"
    )
    offers_df = requests_df.toDF("offer_id", "group", "day").selectExpr(
        "*", "offer_id % 3 AS capacity"
    )
    matched_df = match_first_come(requests_df, offers_df)
    assert (
        "SinglePartition" not in get_query_plan(matched_df)
        and get_largest_partition_share(matched_df) < 0.25
    )
    assert (
        matched_df.filter(
            "offer_id <=> request_id + if(request_id % 3 = 2, 0, 1)"
        ).count()
        == 9000
    )
