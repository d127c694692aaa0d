"""The discrete power-law (Zipf) distribution: P(x) = c / x**a for integers x >= x_min.

Its infinite series are evaluated with the Euler-Maclaurin formula: the first terms are summed
directly, and the tail is approximated by an integral plus correction terms. For exponents in
(1, 20] this is accurate to about 14 digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    least,
    lit,
    log1p,
    sequence,
    transform,
    when,
)

from haulscope.functions.numbers import sum_columns

NUM_DIRECT_TERMS = 12
# The Bernoulli numbers B(2j), each divided by (2j)!.
EULER_MACLAURIN_COEFFICIENTS = (
    1 / 12,
    -1 / 720,
    1 / 30_240,
    -1 / 1_209_600,
    1 / 47_900_160,
)
BISECTION_STEPS = 52
# Cap sampled values so that their sum cannot overflow a double.
MAX_SAMPLE_VALUE = 1e250


def zeta(exponent: Column, x_min: Column) -> Column:
    """Return the Hurwitz zeta function: the sum of ``x ** -exponent`` over x_min, x_min + 1, ..."""
    tail_start = x_min + float(NUM_DIRECT_TERMS)
    direct_sum = sum_columns(
        F.pow(x_min + k, -exponent) for k in range(NUM_DIRECT_TERMS)
    )
    corrections = sum_columns(
        term for term, _ in _correction_terms(exponent, tail_start)
    )
    return direct_sum + F.pow(tail_start, -exponent) * (
        tail_start / (exponent - 1) + 0.5 + corrections
    )


def mean_log_ratio(exponent: Column, x_min: Column) -> Column:
    """Return the expected value of ``ln(x / x_min)``, which decreases as the exponent increases."""
    tail_start = x_min + float(NUM_DIRECT_TERMS)
    log_ratio = log1p(NUM_DIRECT_TERMS / x_min)
    direct_sum = sum_columns(
        log1p(k / x_min) * F.pow(x_min + k, -exponent)
        for k in range(1, NUM_DIRECT_TERMS)
    )
    integral = tail_start / (exponent - 1) * (log_ratio + 1 / (exponent - 1))
    corrections = sum_columns(
        term * (log_ratio - log_deriv)
        for term, log_deriv in _correction_terms(exponent, tail_start)
    )
    tail_sum = F.pow(tail_start, -exponent) * (integral + log_ratio / 2 + corrections)
    return (direct_sum + tail_sum) / zeta(exponent, x_min)


def mle_exponent(
    observed_mean: Column, x_min: Column, lower_bound: float, upper_bound: float
) -> Column:
    """Return the bounded maximum-likelihood exponent, given the sample mean of ``ln(x / x_min)``.

    The log-likelihood is concave and peaks where the expected mean equals the observed mean, so
    the estimate is found by bisection.
    """

    def is_at_most_mle(exponent: Column) -> Column:
        return mean_log_ratio(exponent, x_min) >= observed_mean

    def bisect_step(low: Column, step: Column) -> Column:
        midpoint = least(
            low + (upper_bound - lower_bound) / F.pow(2.0, step),
            lit(float(upper_bound)),
        )
        return _let(
            midpoint,
            lambda exponent: when(is_at_most_mle(exponent), exponent).otherwise(low),
        )

    steps = sequence(lit(0), lit(BISECTION_STEPS))
    return aggregate(steps, lit(float(lower_bound)), bisect_step)


def zipf_quantile(exponent: Column, probability: Column) -> Column:
    """Return the largest integer x with ``P(X >= x) >= probability``, for x_min = 1.

    ``probability`` must be positive. Passing a uniform random value gives inverse transform
    sampling. The tail sum from x is bounded by the integrals from x and from x - 1/2, so inverting
    the integral leaves two candidates, and one zeta evaluation selects between them.
    """

    def invert_tail_sum(tail_sum: Column) -> Column:
        estimate = least(
            F.pow(tail_sum * (exponent - 1), 1 / (1 - exponent)), lit(MAX_SAMPLE_VALUE)
        )
        return _let(
            estimate - estimate % 1 + 1,
            lambda upper: when(zeta(exponent, upper) >= tail_sum, upper).otherwise(
                upper - 1
            ),
        )

    return _let(probability * zeta(exponent, lit(1.0)), invert_tail_sum)


def _correction_terms(
    exponent: Column, tail_start: Column
) -> Iterator[tuple[Column, Column]]:
    """Yield each correction term and its logarithmic derivative with respect to the exponent."""
    rising_factor = exponent / tail_start
    log_deriv = 1 / exponent
    for index, coefficient in enumerate(EULER_MACLAURIN_COEFFICIENTS):
        yield coefficient * rising_factor, log_deriv
        odd = exponent + (2 * index + 1)
        even = exponent + (2 * index + 2)
        rising_factor = rising_factor * odd * even / (tail_start * tail_start)
        log_deriv = log_deriv + 1 / odd + 1 / even


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), func)[0]
