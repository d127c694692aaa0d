"""Tests for query plans: scans and pushdown, broadcast joins and skew handling."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import struct

from haulscope import jobs
from haulscope.operators.joins import attach
from haulscope.operators.ordering import rank_in_group
from haulscope.operators.skew import find_hot_keys
from haulscope.plans.dashboard.refresh import STANDALONE_PANELS
from haulscope.plans.quality import profile
from haulscope.plans.quality.validation import run_checks
from haulscope.session import stored_bytes, using_settings
from haulscope.sources.catalog import read_tables
from tests.support import (
    to_multiset,
    get_largest_partition_share,
    get_query_plan,
    to_tuples,
)


@pytest.fixture
def skewed(spark):
    return spark.range(9000).selectExpr("id", "if(id % 3 = 0, 7, nullif(id, 1)) AS key")


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample):
    plan = get_query_plan(jobs.on_time_rate_monthly(spark, sample))
    assert (
        "EqualTo(shipment_status,delivered)" in re.search(r"PushedFilters: .*", plan)[0]
    )
    assert re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]) == [
        "shipment_date",
        "estimated_delivery",
        "actual_delivery",
        "shipment_status",
    ]


def test_checks_on_same_table_share_one_scan(spark, sample):
    assert (
        get_query_plan(jobs.quality_null_rates(spark, sample)).count("ReadSchema") == 3
    )


@pytest.mark.parametrize("panel", [*STANDALONE_PANELS, jobs.quality_summary])
def test_panels_use_equi_joins_and_broadcast_only_warehouses(
    cluster_like, sample, panel
):
    plan = get_query_plan(panel(cluster_like, sample))
    assert not re.search("Cartesian|NestedLoop|Python", plan)
    for join_keys in re.findall(r"\) BroadcastHashJoin.*\nLeft keys (.*)", plan):
        assert "warehouse_id" in join_keys


def test_table_is_broadcast_only_within_threshold(spark, sample):
    items_df, products_df = read_tables(spark, sample, "shipment_items", "products")
    lookup_df = products_df.select("product_id", struct("*").alias("product"))
    for threshold, is_broadcast in [(stored_bytes(products_df), True), (1000, False)]:
        with using_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}
        ):
            assert (
                "Broadcast" in get_query_plan(attach(items_df, lookup_df, "product_id"))
            ) == is_broadcast


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_reduces_skew_and_matches_unsalted_join(cluster_like, skewed, how):
    first_key = 8 if how == "left_anti" else 7
    lookup_df = cluster_like.range(first_key, 6000).selectExpr(
        "id AS key", "-id AS value"
    )
    unsalted_df = skewed.join(lookup_df, "key", how)
    salted_df = attach(skewed, lookup_df, "key", how)
    assert to_multiset(salted_df, *unsalted_df.columns) == to_multiset(unsalted_df)
    assert (
        get_largest_partition_share(salted_df)
        < 0.25
        < get_largest_partition_share(unsalted_df)
    )


def test_ranking_distributes_hot_key_across_partitions(cluster_like, skewed):
    df = skewed.dropna()
    assert (
        get_largest_partition_share(
            rank_in_group(df, "key", ["id"], find_hot_keys(df, "key"))
        )
        < 0.25
    )


def test_validation_scans_and_shuffles_shipments_once(cluster_like, sample):
    plan = get_query_plan(run_checks(cluster_like, sample))
    assert plan.count("/shipments.parquet]") == 1
    assert plan.count("hashpartitioning(shipment_id") == 3


@pytest.mark.parametrize("size", [3000, 9000])
def test_profiling_task_count_scales_with_table_size(
    cluster_like, monkeypatch, out, size
):
    monkeypatch.setattr(profile, "CELLS_PER_TASK", 500, raising=False)
    df = cluster_like.range(size, numPartitions=1).selectExpr(
        "id", "nullif(id % 3, 0) AS rest"
    )
    sc = cluster_like.sparkContext
    original_conf = cluster_like.conf.getAll
    sc.setLocalProperty("spark.jobGroup.id", out)
    try:
        actual = to_tuples(profile.profile_columns({"numbers": df}))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(actual) == [
        ("numbers", "id", size, 0, size, "0", str(size - 1), "0", 1),
        ("numbers", "rest", size, size // 3, 2, "1", "2", "1", size // 3),
    ]
    assert cluster_like.conf.getAll == original_conf

    tracker = sc.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(out))
    stages = filter(
        None,
        map(
            tracker.getStageInfo,
            {stage_id for job in job_infos for stage_id in job.stageIds},
        ),
    )
    task_counts = [stage.numTasks for stage in stages if stage.numCompletedTasks]
    # Three stages should scale: partial value counts, final value counts and per-column aggregation.
    assert sum(count >= 2 * size / 500 for count in task_counts) == 3


def test_hot_key_detection_samples_each_column_once(cluster_like, skewed):
    assert find_hot_keys(skewed, "key") == [7]
    with patch.object(type(skewed), "sample", side_effect=AssertionError):
        assert find_hot_keys(skewed, "key") == [7]
