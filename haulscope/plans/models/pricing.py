"""Imputation of missing shipment costs with a price model trained on billed shipments."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    floor,
    ln,
    log10,
    percentile_approx,
    year,
)

from haulscope.functions.chance import DEFAULT_SEED, uniform
from haulscope.plans.insights.freight import RATE_PER_KG
from haulscope.plans.models.fitting import (
    LINEAR_REGRESSION_PARAMS,
    fit,
    publish_model_metrics,
    save_and_reload,
)
from haulscope.plans.routes import with_route
from haulscope.session import run_concurrently
from haulscope.sources.catalog import Source, read_tables
from haulscope.sources.published import Output
from haulscope.sources.scratch import materialize

FEATURES = ("carrier", "route_type", "origin_type", "year", "weight_class")
HOLDOUT_FRACTION = 0.1
MEDIAN_ACCURACY = 200


def impute_shipment_cost(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Impute missing costs for shipments with a positive weight, alongside their ``total_cost``.

    Fits a linear model to the log price per kilogram. Labels are per-cell medians, which are robust
    to overbilling and incorrect weights, and the other two cost columns are not used in training.
    Saves the model and publishes ``imputed_costs``. ``imputed_costs_quality`` reports the error on
    a 10% holdout of billed shipments, using the same model trained without them.
    """
    output = Output(spark, output_dir)
    shipments, warehouses = read_tables(spark, source, "shipments", "warehouses")
    cost = col("shipment_cost").cast("double")
    weight = col("total_weight").cast("double")
    shipment_features = with_price_features(
        shipments.filter(col("total_weight") > 0), warehouses
    )
    billed = shipment_features.filter(col("shipment_cost") > 0).withColumn(
        "held_out", uniform("shipment_id", seed, "held out") < HOLDOUT_FRACTION
    )
    cells = materialize(
        billed.groupBy(*FEATURES, "held_out").agg(
            percentile_approx(ln(cost / weight), 0.5, MEDIAN_ACCURACY).alias("label"),
            count("*").cast("double").alias("weight"),
        )
    )
    final_model, eval_model = run_concurrently(
        spark, _fit_price_model, [cells, cells.filter(~col("held_out"))]
    )
    model, model_path = save_and_reload(final_model, output, "imputed_costs")

    predicted = (weight * exp("prediction")).alias("predicted_cost")
    metrics = eval_model.transform(billed.filter("held_out")).agg(
        count("*").alias("shipments"),
        percentile_approx(F.abs(predicted - cost) / cost, 0.5).alias(
            "median_relative_error"
        ),
    )
    publish_model_metrics(output, "imputed_costs", metrics, model_path)
    unbilled = model.transform(shipment_features.filter(col("shipment_cost").isNull()))
    return output.publish(
        "imputed_costs", unbilled.select("shipment_id", predicted, "total_cost")
    )


def with_price_features(shipments: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Add the feature columns required by the saved model, bucketing weight by powers of ten."""
    return with_route(shipments, warehouses, "left").withColumns(
        {
            "year": year("shipment_date").cast("string"),
            "weight_class": floor(log10("total_weight")).cast("string"),
        }
    )


def _fit_price_model(cells: DataFrame) -> PipelineModel:
    return fit(
        cells,
        FEATURES,
        LinearRegression(**LINEAR_REGRESSION_PARAMS),
        [math.log(RATE_PER_KG)],
    )
