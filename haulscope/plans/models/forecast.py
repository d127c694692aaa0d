"""Daily order forecasts by region."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    month,
    weekday,
    when,
    zeroifnull,
)

from haulscope.functions.numbers import ratio
from haulscope.operators.joins import broadcast_if_small
from haulscope.operators.summaries import grand_total
from haulscope.sources.catalog import Source, read_tables
from haulscope.sources.published import Output
from haulscope.sources.scratch import materialize

FORECAST_YEAR = 2024
FIT_ITERATIONS = 50
# Pseudo-count, in orders, for the prior of no seasonality and no growth.
SMOOTHING_PRIOR = 0.01


def forecast_daily_orders(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    year: int = FORECAST_YEAR,
) -> DataFrame:
    """Return predicted and actual orders for each region and day of ``year``.

    Fits a Poisson model with weekday factors, month factors and yearly levels to network-wide
    history. Growth is estimated from the levels, and the forecast is allocated to regions by their
    historical share. Publishes ``order_forecast``, plus ``order_forecast_quality`` with the
    absolute errors of the model and of a naive baseline (the previous year's daily mean).
    """
    orders, warehouses = read_tables(spark, source, "customer_orders", "warehouses")
    warehouse_regions = broadcast_if_small(warehouses).select(
        col("warehouse_id").alias("fulfillment_warehouse_id"), "region"
    )
    daily_orders = materialize(
        orders.join(warehouse_regions, "fulfillment_warehouse_id")
        .groupBy("region", col("order_date").alias("day"))
        .agg(count("*").alias("orders"))
    )
    history = daily_orders.filter(F.year("day") < year)
    days_last_year = (date(year, 1, 1) - date(year - 1, 1, 1)).days
    region_stats = history.groupBy("region").agg(
        F.sum("orders").alias("past_orders"),
        (F.sum(when(F.year("day") == year - 1, col("orders"))) / days_last_year).alias(
            "naive"
        ),
    )
    region_share = ratio(col("past_orders"), grand_total(history, "orders"))
    region_days = (
        warehouses.select("region")
        .distinct()
        .join(region_stats.withColumn("share", region_share), "region", "left")
        .withColumn("day", _explode_date_range(date(year, 1, 1), date(year, 12, 31)))
        .join(daily_orders, ["region", "day"], "left")
        .fillna(0)
    )

    output = Output(spark, output_dir)
    forecast = output.publish(
        "order_forecast",
        _with_network_forecast(region_days, history, year).select(
            "region",
            col("day").alias("forecast_date"),
            col("orders").alias("actual_orders"),
            (col("share") * col("prediction")).alias("predicted_orders"),
            col("naive").alias("last_year_mean"),
        ),
    )
    actual = col("actual_orders")
    metrics = forecast.agg(
        F.sum(F.abs(col("predicted_orders") - actual)).alias("model_error"),
        F.sum(F.abs(col("last_year_mean") - actual)).alias("last_year_mean_error"),
    )
    output.publish("order_forecast_quality", metrics)
    return forecast.drop("last_year_mean")


def _with_network_forecast(df: DataFrame, history: DataFrame, year: int) -> DataFrame:
    """Add ``prediction``: the expected network-wide order count for each row's ``day``."""
    (first_day,) = history.agg(F.min("day")).first()
    if first_day is None:
        return df.withColumn("prediction", lit(0.0))

    calendar = df.sparkSession.range(1).select(
        _explode_date_range(first_day, date(year - 1, 12, 31))
    )
    # Small enough to collect: at most 84 cells (12 months x 7 weekdays) per calendar year.
    cells = (
        calendar.unionByName(history, allowMissingColumns=True)
        .groupBy(F.year("day"), month("day") - 1, weekday("day"))
        .agg(count_distinct("day"), zeroifnull(F.sum("orders")))
    )
    level, month_factors, weekday_factors = _fit_seasonal_factors(
        np.array(sorted(cells.collect())), year
    )
    seasonality = (
        lit(month_factors)[month("day") - 1] * lit(weekday_factors)[weekday("day")]
    )
    return df.withColumn("prediction", level * seasonality)


def _fit_seasonal_factors(
    cells: np.ndarray, year: int
) -> tuple[float, list[float], list[float]]:
    """Estimate the daily level for ``year``, the month factors and the weekday factors.

    Each row of ``cells`` is (year, month, weekday, day count, order count). Iterative proportional
    fitting rescales each set of factors to match its totals, maximising the Poisson likelihood.
    """
    cells = cells[np.isin(cells[:, 0], cells[cells[:, 4] > 0, 0])]
    years, year_indices = np.unique(cells[:, 0], return_inverse=True)
    _, months, weekdays, day_counts, order_counts = cells.T
    expected = day_counts.astype(float)
    levels = np.ones(len(years))
    month_factors = np.ones(12)
    weekday_factors = np.ones(7)
    steps = [
        (levels, year_indices, 0),
        (month_factors, months, SMOOTHING_PRIOR),
        (weekday_factors, weekdays, SMOOTHING_PRIOR),
    ]
    for factors, indices, prior in steps * FIT_ITERATIONS:
        exposure = expected / factors[indices]
        observed, total_exposure = (
            np.bincount(indices, values, len(factors))
            for values in (order_counts, exposure)
        )
        factors[:] = (observed + prior) / (total_exposure + prior)
        expected = exposure * factors[indices]

    # Weight years by order volume so that outlier dates have negligible effect on level and growth.
    volumes = np.bincount(year_indices, order_counts)
    log_levels = np.log(levels)
    growth_weights = 1 / (1 / volumes[:-1] + 1 / volumes[1:])
    growth = (
        growth_weights
        @ (np.diff(log_levels) / np.diff(years))
        / (growth_weights.sum() + SMOOTHING_PRIOR)
    )
    level = np.exp(np.average(log_levels + growth * (year - years), weights=volumes))
    return float(level), month_factors.tolist(), weekday_factors.tolist()


def _explode_date_range(start_date: date, end_date: date) -> Column:
    return explode(expr(f"sequence(DATE '{start_date}', DATE '{end_date}')")).alias(
        "day"
    )
