"""Random sampling with exact sample sizes, reproducible from a seed regardless of row order."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, floor, least, lit, shiftright

from haulscope.functions.chance import uniform
from haulscope.operators.expand import expand_range
from haulscope.operators.ordering import running_total

BITS_PER_PASS = 12
TICKETS_TO_SORT = 10_000


def exact_sample_condition(
    rows: DataFrame, random_key: Column, fraction: Fraction
) -> Column:
    """Return a filter condition that selects exactly ``fraction`` of the rows, rounded down.

    Selects the lowest values of ``random_key``, a unique, uniformly distributed bigint. The cutoff
    is found by radix selection: count the keys in 4096 buckets, then narrow to the bucket containing
    it. The rows are neither sorted nor shuffled, and three passes cover a hundred trillion of them.
    """
    candidate_keys = rows.select(random_key.alias("ticket"))
    remaining = None
    for shift in range(64 - BITS_PER_PASS, 0, -BITS_PER_PASS):
        bucket_expr = shiftright("ticket", shift)
        bucket_counts = sorted(candidate_keys.groupBy(bucket_expr).count().collect())
        if remaining is None:
            remaining = math.floor(fraction * sum(size for _, size in bucket_counts))
            if remaining == 0:
                return lit(False)
        for bucket_id, size in bucket_counts:
            if remaining <= size:
                candidate_keys = candidate_keys.filter(bucket_expr == bucket_id)
                break
            remaining -= size
        if size <= TICKETS_TO_SORT:
            break
    return random_key <= candidate_keys.orderBy("ticket").take(remaining)[-1].ticket


def weighted_sample_with_replacement(
    rows: DataFrame, key: str, weight: str, fraction: Fraction, seed: int
) -> DataFrame:
    """Sample rows independently with replacement, with probability proportional to ``weight``.

    The sample size is ``fraction`` of the row count, rounded up, and ``draw_no`` numbers the draws
    from 1. ``weight`` must be a positive integer and ``key`` must be unique.

    Each row covers an interval of the cumulative weight, and each draw is a random point in that
    range. Binning the range into buckets of about one draw each turns the range join into an equi-join.
    """
    cumulative = running_total(rows, [key], weight)
    n_draws = math.ceil(fraction * cumulative.count)
    bucket_width = max(1, cumulative.total // max(1, n_draws))

    def to_bucket(point: Column) -> Column:
        return call_function("div", point, lit(bucket_width))

    start = col("running_total") - col(weight)
    end = col("running_total") - 1
    random_point = floor(uniform("draw_no", seed, "draw") * float(cumulative.total))
    draws = (
        rows.sparkSession.range(1, n_draws + 1)
        .toDF("draw_no")
        .withColumn("_point", least(random_point, lit(cumulative.total - 1)))
        .withColumn("_cell", to_bucket(col("_point")))
    )
    return (
        expand_range(cumulative.rows, to_bucket(start), to_bucket(end), "_cell")
        .join(draws, "_cell")
        .filter(col("_point").between(start, end))
        .select("draw_no", *rows.columns)
    )
