import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    corr,
    count_distinct,
    sort_array,
)

from haulscope.functions.chance import ticket, uniform, uniform_int
from haulscope.functions.dates import time_bucket, seconds_between, text_date, text_time
from haulscope.functions.numbers import exceeds_tolerance, percent, rounded_ratio
from haulscope.functions.text import canonicalize, normalize_text
from tests.awkward_tables import MALFORMED_DATES, MALFORMED_TIMESTAMPS
from tests.support import make_df, to_tuples


def evaluate(spark, expression, schema, rows):
    return [
        value for (value,) in to_tuples(make_df(spark, schema, rows).select(expression))
    ]


def test_date_parsing_is_strict(spark):
    valid = ["0001-01-01", "1582-10-10", "2024-02-29", "9999-12-31"]
    parsed = evaluate(
        spark, text_date("t"), "t string", [(text,) for text in valid + MALFORMED_DATES]
    )
    assert parsed == [*map(date.fromisoformat, valid), *[None] * len(MALFORMED_DATES)]


def test_timestamp_parsing_is_strict(spark):
    valid = ["0001-01-01 00:00:00", "2024-03-10 02:30:00", "9999-12-31 23:59:59"]
    parsed = evaluate(
        spark,
        text_time("t"),
        "t string",
        [(text,) for text in valid + MALFORMED_TIMESTAMPS],
    )
    assert parsed == [
        *map(datetime.fromisoformat, valid),
        *[None] * len(MALFORMED_TIMESTAMPS),
    ]


def test_time_arithmetic_ignores_daylight_saving(spark):
    rows = [
        ("2024-03-10 01:30:00", "2024-03-10 02:30:00"),
        ("1969-12-31 23:59:59", None),
    ]
    elapsed_seconds = seconds_between(text_time("a"), text_time("b"))
    assert evaluate(spark, elapsed_seconds, "a string, b string", rows) == [3600, None]
    epoch_day = time_bucket(text_time("a"), 86400)
    assert evaluate(spark, epoch_day, "a string, b string", rows) == [19792, -1]


@pytest.mark.parametrize("places", [0, 1, 2, 4])
def test_rounded_ratio_matches_exact_arithmetic(spark, places):
    rng = random.Random(places)
    cases = [("0.57", 2), ("2.01", 2), ("-5.35", 2), ("-5", 2), ("5", -2)]
    cases += [("4999999999999999.99", 10**16)]
    cases += [
        (f"{rng.randint(-9999, 9999)}e-2", rng.choice([3, 8, 40, 200]))
        for _ in range(300)
    ]

    def compute_expected(numerator: str, denominator: int) -> float:
        exact = Fraction(numerator) / denominator * 10**places
        return int(abs(exact) + Fraction(1, 2)) * (-1 if exact < 0 else 1) / 10**places

    rows = [(Decimal(numerator), denominator) for numerator, denominator in cases]
    ratio = rounded_ratio(col("n"), col("d"), places)
    assert evaluate(spark, ratio, "n decimal(22,2), d long", rows) == [
        compute_expected(*c) for c in cases
    ]


def test_percent_is_null_for_zero_denominator_or_null_numerator(spark):
    rows = [(1, 800), (0, 0), (None, 4)]
    percentage = percent(col("part"), col("whole"))
    assert evaluate(spark, percentage, "part long, whole long", rows) == [
        0.13,
        None,
        None,
    ]


def test_boundary_value_does_not_exceed_tolerance(spark):
    pairs = [("1.61", "1.40"), ("1.62", "1.40"), ("-1.19", "-1.40"), ("0.01", "0")]
    rows = [tuple(map(Decimal, pair)) for pair in pairs]
    is_out_of_tolerance = exceeds_tolerance(col("v"), col("y"), 15)
    actual = evaluate(
        spark, is_out_of_tolerance, "v decimal(4,2), y decimal(4,2)", rows
    )
    assert actual == [False, True, False, True]


def test_normalization_ignores_only_ascii_case_and_surrounding_spaces(spark):
    rows = [(" B2b ",), ("\tb2b",), ("ÉB",), (None,)]
    assert evaluate(spark, normalize_text("t"), "t string", rows) == [
        "b2b",
        "\tb2b",
        "Éb",
        None,
    ]
    assert evaluate(spark, canonicalize("t", ("B2B",)), "t string", rows) == [
        "B2B",
        None,
        None,
        None,
    ]


def test_random_values_are_uniform_unique_and_uncorrelated_across_salts(spark):
    stats_df = spark.range(50_000).agg(
        count_distinct(ticket("id", 1, "a")),
        avg(uniform("id", 1, "a")),
        corr(uniform("id", 1, "a"), uniform("id", 1, "b")),
        sort_array(collect_set(uniform_int("id", 1, "a", 2, 5))),
    )
    distinct_count, mean, correlation, int_values = stats_df.first()
    assert (distinct_count, int_values) == (50_000, [2, 3, 4, 5])
    assert mean == pytest.approx(0.5, abs=0.01) and abs(correlation) < 0.02
