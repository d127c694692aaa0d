"""Data validation: row counts, defect rates checked against thresholds, and an overall verdict."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    format_string,
    inline,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from haulscope.functions.numbers import percent
from haulscope.functions.text import map_values
from haulscope.operators.summaries import row_counts, with_total_row
from haulscope.plans.quality import measures
from haulscope.plans.quality.measures import Metric, take_measures
from haulscope.schema import EXPECTED_ROWS
from haulscope.sources.catalog import Source, read_source_tables
from haulscope.sources.published import Output


@dataclass(frozen=True)
class QualityCheck:
    """A check that passes when the metric's percentage is between ``lo`` and ``hi``, inclusive.

    The lower bound matters too: a sudden drop in a defect rate may indicate lost or altered data.
    """

    name: str
    measure: Metric
    lo: float
    hi: float


_IMPOSSIBLE_DATES = measures.early_date_metric(
    "shipments", "actual_delivery", "shipment_date", count_empty=False
)
_PAST_REQUESTED_DATES = measures.early_date_metric(
    "customer_orders", "requested_delivery_date", "order_date", count_empty=False
)

# Default checks, with lower and upper thresholds in percent.
ORPHAN_CHECK = QualityCheck("orphan_products", measures.ORPHAN_ITEMS, 7, 11)
CHECKS = (
    *(
        QualityCheck(f"null_{column}", measures.null_rate_metric(table, column), 2, 6)
        for table, column in measures.CRITICAL_COLUMNS
    ),
    QualityCheck("duplicate_skus", measures.DUPLICATED_SKUS, 1, 3),
    ORPHAN_CHECK,
    QualityCheck("impossible_dates", _IMPOSSIBLE_DATES, 3.5, 6.5),
    QualityCheck("missing_events", measures.UNTRACKED_SHIPMENTS, 12, 18),
    QualityCheck(
        "weight_mismatches",
        measures.weight_mismatch_metric(1, only_positive=True),
        7,
        13,
    ),
    QualityCheck("negative_inventory", measures.NEGATIVE_STOCK, 1.5, 4.5),
    QualityCheck("past_requested_dates", _PAST_REQUESTED_DATES, 3.5, 6.5),
)


def validate_row_counts(
    spark: SparkSession, source: Source, expected: Mapping[str, int] = EXPECTED_ROWS
) -> DataFrame:
    """Compare actual and expected row counts per table. Mismatches are flagged, not raised."""
    counts = row_counts(read_source_tables(spark, source)).withColumn(
        "expected", map_values(col("table_name"), EXPECTED_ROWS | dict(expected))
    )
    return with_total_row(counts, "table_name").withColumn(
        "differs", col("row_count") != col("expected")
    )


def validate_quality_checks(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    checks: Sequence[QualityCheck] = CHECKS,
    expected: Mapping[str, int] = EXPECTED_ROWS,
) -> DataFrame:
    """Count all rows, run all checks, and return one row per check with the overall verdict.

    Publishes ``row_counts``, ``quality_report`` and ``quality_verdict``. Failed checks are
    reported there and do not fail the job.
    """
    tables = read_source_tables(spark, source)
    output = Output(spark, output_dir)
    report = output.publish_all(
        {
            "quality_report": run_checks(spark, tables, checks),
            "row_counts": validate_row_counts(spark, tables, expected),
        }
    )["quality_report"]
    count_columns = ["checks_passed", "checks_total"]
    output.publish(
        "quality_verdict", report.select(*count_columns, "verdict").distinct()
    )
    return report.drop(*count_columns)


def run_checks(
    spark: SparkSession, source: Source, checks: Sequence[QualityCheck] = CHECKS
) -> DataFrame:
    """Return one row per check, each including the passed and total counts and overall verdict."""
    thresholds = array(
        *(
            struct(
                lit(check.measure.name).alias("of_measure"),
                lit(check.name).alias("check_name"),
                lit(float(check.lo)).alias("lo"),
                lit(float(check.hi)).alias("hi"),
            )
            for check in checks
        )
    )
    check_results = (
        take_measures(spark, source, *(check.measure for check in checks))
        .select("*", inline(thresholds))
        .filter(col("measure") == col("of_measure"))
        .withColumn("pct", zeroifnull(percent(col("bad_count"), col("total_count"))))
        .withColumn("passed", col("pct").between(col("lo"), col("hi")))
        .select("check_name", "bad_count", "total_count", "pct", "lo", "hi", "passed")
    )
    failure_count = col("checks_total") - col("checks_passed")
    verdict = when(failure_count == 0, "ALL CHECKS PASSED").otherwise(
        format_string("%d CHECK(S) FAILED", failure_count)
    )
    return check_results.agg(
        sort_array(collect_list(struct("*"))).alias("outcomes"),
        count_if("passed").alias("checks_passed"),
        count("*").alias("checks_total"),
    ).select(
        inline("outcomes"), verdict.alias("verdict"), "checks_passed", "checks_total"
    )
