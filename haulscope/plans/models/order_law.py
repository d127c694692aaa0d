"""Power-law fitting for orders per customer (Clauset, Shalizi and Newman, 2009)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, log

from haulscope.functions.power_law import mle_exponent, zeta
from haulscope.operators.joins import attach
from haulscope.operators.latest import first_per_key
from haulscope.session import get_shuffle_partitions
from haulscope.sources.catalog import Source, read_tables
from haulscope.sources.scratch import materialize

MIN_TAIL_SIZE = 10
EXPONENT_RANGE = (1.01, 20.0)


def fit_order_power_law(
    spark: SparkSession, source: Source, min_tail: int = MIN_TAIL_SIZE
) -> DataFrame:
    """Fit a power law and its lower cutoff to orders per customer, for each customer type.

    Only includes known customers with at least one order. An order count is a candidate ``cutoff``
    if its tail has at least ``min_tail`` customers and more than one distinct value. Selects the
    candidate whose maximum-likelihood fit has the smallest Kolmogorov-Smirnov (KS) distance,
    breaking ties by lowest cutoff. The fit is null if there are no candidates.
    """
    customers, orders = read_tables(spark, source, "customers", "customer_orders")
    order_counts = orders.groupBy("customer_id").agg(count("*").alias("value"))
    fits = fit_power_laws(
        order_counts.join(customers, "customer_id"), "customer_type", min_tail
    )
    return fits.withColumnsRenamed(
        {"members": "customer_count", "tail": "tail_customers"}
    )


def fit_power_laws(
    df: DataFrame, group_col: str, min_tail: int = MIN_TAIL_SIZE
) -> DataFrame:
    """Fit a power law per group to the positive integers in ``value``.

    Returns ``members``, ``cutoff``, ``tail``, ``exponent`` and ``ks_distance`` for each group.

    Operates on the histogram. Values that sum to n have at most sqrt(2n) distinct values, so
    comparing each cutoff with every higher value takes at most n comparisons. These are
    partitioned by cutoff and aggregated within each partition.
    """
    value, frequency = col("value"), col("count")
    tail_window = Window.partitionBy(group_col).orderBy(desc("value"))
    histogram = materialize(
        df.groupBy(group_col, "value")
        .count()
        .withColumn("at_least", F.sum(frequency).over(tail_window))
        .withColumn("log_sum", F.sum(frequency * log(value)).over(tail_window))
    )

    candidate_tails = histogram.filter(
        (col("at_least") >= min_tail) & (col("at_least") > frequency)
    )
    mean_log_ratio = col("log_sum") / col("at_least") - log(value)
    candidate_fits = materialize(
        candidate_tails.repartition(
            get_shuffle_partitions(df.sparkSession), group_col, "value"
        ).select(
            value.alias("cutoff"),
            group_col,
            col("at_least").alias("tail"),
            mle_exponent(mean_log_ratio, value, *EXPONENT_RANGE).alias("exponent"),
        )
    )
    best_fits = first_per_key(
        _compute_ks_distances(candidate_fits, histogram, group_col),
        [group_col],
        ["ks_distance", "cutoff"],
    )
    return (
        histogram.groupBy(group_col)
        .agg(F.sum(frequency).alias("members"))
        .join(best_fits, group_col, "left")
    )


def _compute_ks_distances(
    fits: DataFrame, histogram: DataFrame, group_col: str
) -> DataFrame:
    """Compute the KS distance between each fit and the empirical distribution of its tail.

    The maximum deviation occurs just before or after a step in the empirical CDF.
    """
    exponent = col("exponent")
    value = col("value")
    normaliser = col("whole")
    fit_bins = attach(
        fits.withColumn("whole", zeta(exponent, col("cutoff"))), histogram, group_col
    )
    ccdf_diff = col("at_least") / col("tail") - zeta(exponent, value) / normaliser
    pmf_diff = col("count") / col("tail") - F.pow(value, -exponent) / normaliser
    return (
        fit_bins.filter(value >= col("cutoff"))
        .withColumn("gap", ccdf_diff)
        .groupBy(group_col, "cutoff", "tail", "exponent")
        .agg(
            F.max(greatest(F.abs("gap"), F.abs(col("gap") - pmf_diff))).alias(
                "ks_distance"
            )
        )
    )
