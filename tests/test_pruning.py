"""Tests for the ID range filter: which rows it matches and how many comparisons it needs."""

from datetime import date

from haulscope import jobs
from haulscope.operators.pruning import MAX_RANGES, build_id_range_filter
from tests.support import to_multiset, make_df, records, to_tuples


def get_optimized_condition(df):
    return df._jdf.queryExecution().optimizedPlan().condition()


def test_ids_with_small_gaps_merge_into_one_range(spark):
    ids_df = spark.range(100_000, 200_000).filter("id % 256 != 0")
    filtered_df = spark.range(300_000).filter(build_id_range_filter(ids_df, "id"))
    assert (
        get_optimized_condition(filtered_df).sql()
        == "((id >= 100000L) AND (id <= 199999L))"
    )


def test_many_ranges_use_binary_search_and_skip_row_groups(spark, out):
    spark.range(0, 400_000, numPartitions=4).write.parquet(out)
    ids_df = spark.range(MAX_RANGES).selectExpr("id * 700 AS id")
    filtered_df = spark.read.parquet(out).filter(build_id_range_filter(ids_df, "id"))
    assert sorted(row.id for row in filtered_df.collect()) == list(
        range(0, 700 * MAX_RANGES, 700)
    )
    assert get_optimized_condition(filtered_df).height() < 25
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 100_000


def test_handles_duplicate_extreme_and_missing_ids(spark):
    id_rows = [(-(2**63),), (-1,), (7,), (7,), (2**63 - 1,)]
    ids_df = make_df(spark, "id long", id_rows)
    df = make_df(spark, "id long", [*id_rows, (None,), (10**9,)])
    assert to_multiset(df.filter(build_id_range_filter(ids_df, "id"))) == to_multiset(
        ids_df
    )
    assert df.filter(build_id_range_filter(ids_df.limit(0), "id")).isEmpty()


def test_old_shipment_within_recent_id_range_is_excluded_from_demand(
    cluster_like, source
):
    recent_date = date(2024, 6, 1)
    old_date = date(2020, 1, 1)
    shipments = [
        (n, 1, old_date if n == 256 else recent_date) for n in range(1, 10_000)
    ]
    items = [
        (1, 255, 5, 2),
        (2, 256, 5, 100),
        (3, 257, 5, 3),
        (3, 257, 5, 3),
        (4, None, 5, 100),
    ]
    source_dir = source(
        inventory=records(
            "warehouse_id product_id quantity_on_hand reorder_level", (1, 5, 4, 9)
        ),
        shipments=records("shipment_id origin_warehouse_id shipment_date", *shipments),
        shipment_items=records(
            "shipment_item_id shipment_id product_id quantity", *items
        ),
    )
    reorder_df = jobs.reorder_list(cluster_like, source_dir)
    assert to_tuples(reorder_df, "recent_units", "days_of_cover") == [(8, 45.0)]
