"""Late-delivery and transit-time prediction from features available at dispatch."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, greatest, lit, month, when

from haulscope.plans.dashboard.delivery import get_promised_deliveries
from haulscope.plans.models.fitting import (
    LINEAR_REGRESSION_PARAMS,
    fit,
    fit_huber,
    publish_model_metrics,
    save_and_reload,
)
from haulscope.plans.routes import with_route
from haulscope.sources.catalog import Source, read_tables
from haulscope.sources.published import Output
from haulscope.sources.scratch import materialize

SCORING_START_DATE = date(2024, 1, 1)
FEATURES = ("carrier", "origin", "route_type", "dest_type", "month", "promise")

# Huber loss threshold: larger residuals have no more influence on the fit than one of this size.
HUBER_DELTA_DAYS = 3.0


def predict_late_delivery(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    score_from: date = SCORING_START_DATE,
) -> DataFrame:
    """Return the late probability and actual outcome for shipments on or after ``score_from``.

    Trains a logistic regression on earlier shipments and saves the model. Publishes the scores as
    ``late_delivery`` and the holdout metrics, including ROC AUC, as ``late_delivery_quality``.
    """
    output = Output(spark, output_dir)
    train_cells, test_shipments = _split_train_test(
        spark, source, score_from, col("is_late")
    )
    fitted_model = fit(
        train_cells,
        FEATURES,
        LogisticRegression(**LINEAR_REGRESSION_PARAMS),
        [0.0, 1.0],
    )
    model, model_path = save_and_reload(fitted_model, output, "late_delivery")
    probability = vector_to_array(col("probability"))[1].alias("late_probability")
    scores = output.publish(
        "late_delivery",
        model.transform(test_shipments).select("shipment_id", "is_late", probability),
    )

    label = col("is_late").cast("double")
    score_counts = (
        scores.groupBy("late_probability", label)
        .count()
        .toDF("score", "label", "weight")
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="weight"
    )
    metrics = scores.agg(
        count("*").alias("shipments"),
        when(F.min(label) < F.max(label), evaluator.evaluate(score_counts)).alias(
            "area_under_roc"
        ),
        avg((col("late_probability") - label) ** 2).alias("brier_score"),
    )
    publish_model_metrics(output, "late_delivery", metrics, model_path)
    return scores


def predict_delivery_days(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    score_from: date = SCORING_START_DATE,
) -> DataFrame:
    """Return predicted, promised and actual transit days for shipments on or after ``score_from``.

    Trains a Huber regression on actual minus promised days for earlier shipments and saves the
    model. Publishes the scores as ``delivery_days``, and the holdout mean absolute errors of the
    model and the promised-days baseline as ``delivery_days_quality``.
    """
    output = Output(spark, output_dir)
    actual = col("actual_days")
    promised = col("promised_days")
    train_cells, test_shipments = _split_train_test(
        spark, source, score_from, actual - promised
    )
    fitted_model = fit_huber(train_cells, FEATURES, HUBER_DELTA_DAYS)
    model, model_path = save_and_reload(fitted_model, output, "delivery_days")
    predicted = greatest(promised + col("prediction"), lit(0.0)).alias("predicted_days")
    predictions = model.transform(test_shipments).select(
        "shipment_id", promised, actual, predicted
    )
    scores = output.publish("delivery_days", predictions)

    metrics = scores.agg(
        count("*").alias("shipments"),
        avg(F.abs(col("predicted_days") - actual)).alias("model_error_days"),
        avg(F.abs(promised - actual)).alias("promise_error_days"),
    )
    publish_model_metrics(output, "delivery_days", metrics, model_path)
    return scores


def with_dispatch_features(shipments: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Add the feature columns required by the saved models. All are known at dispatch time."""
    promised_days = datediff("estimated_delivery", "shipment_date")
    return with_route(shipments, warehouses, "left").withColumns(
        {
            "origin": col("origin_warehouse_id").cast("string"),
            "month": month("shipment_date").cast("string"),
            "promise": promised_days.cast("string"),
        }
    )


def _split_train_test(
    spark: SparkSession, source: Source, score_from: date, label: Column
) -> tuple[DataFrame, DataFrame]:
    """Return training cells from before ``score_from`` and test shipments from that date on."""
    shipments, warehouses = read_tables(spark, source, "shipments", "warehouses")
    deliveries = with_dispatch_features(get_promised_deliveries(shipments), warehouses)
    is_train = col("shipment_date") < score_from
    train_cells = (
        deliveries.filter(is_train)
        .groupBy(*FEATURES, label.cast("double").alias("label"))
        .agg(count("*").cast("double").alias("weight"))
    )
    return materialize(train_cells), deliveries.filter(~is_train)
