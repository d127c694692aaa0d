"""Helpers to fit linear models on categorical features, save them and publish their metrics."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, percentile

from haulscope.sources.published import Output

NUM_HASH_FEATURES = 2**13
PRIOR_WEIGHT = 0.001
HUBER_ITERATIONS = 2

# Shared by all linear estimators. With standardisation off, regularisation shrinks rare
# categories towards the mean.
LINEAR_REGRESSION_PARAMS = {
    "weightCol": "weight",
    "regParam": 1e-4,
    "standardization": False,
    "maxIter": 50,
    "tol": 1e-4,
}


def fit(
    cells: DataFrame,
    features: Sequence[str],
    estimator: Estimator,
    prior_labels: Sequence[float],
) -> PipelineModel:
    """Fit a pipeline to cells containing the ``features``, ``label`` and ``weight`` columns.

    Features are hashed, so null and unseen categories need no vocabulary and contribute nothing.
    ``prior_labels`` have negligible weight and act as a fallback when there is no training data.
    """
    prior = cells.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(list(prior_labels))).alias("label"),
        lit(PRIOR_WEIGHT).alias("weight"),
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    training_data = cells.unionByName(prior, allowMissingColumns=True)
    return Pipeline(stages=[hasher, estimator]).fit(training_data)


def fit_huber(cells: DataFrame, features: Sequence[str], delta: float) -> PipelineModel:
    """Fit a linear regression that is robust to outliers without clipping labels.

    Uses iteratively reweighted least squares, initialised at the median. Each iteration downweights
    cells whose absolute residual exceeds ``delta``, approaching the minimum of the Huber loss.
    """
    median = cells.agg(percentile("label", 0.5, col("weight").cast("bigint"))).first()[
        0
    ]
    predictions = cells.withColumn("prediction", lit(median).cast("double"))
    huber_weight = delta / greatest(F.abs(col("label") - col("prediction")), lit(delta))
    for _ in range(HUBER_ITERATIONS):
        reweighted = predictions.withColumn(
            "weight", col("weight") * huber_weight
        ).select(cells.columns)
        model = fit(
            reweighted,
            features,
            LinearRegression(**LINEAR_REGRESSION_PARAMS),
            [median or 0.0],
        )
        predictions = model.transform(cells)
    return model


def save_and_reload(
    model: PipelineModel, output: Output, name: str
) -> tuple[PipelineModel, str]:
    """Save the model to a new directory under ``models`` and return the reloaded model and path.

    Scoring with the reloaded model verifies that the saved artifact is usable.
    """
    path = f"{output.path}/models/{name}-{uuid4().hex}"
    model.write().save(path)
    return PipelineModel.load(path), path


def publish_model_metrics(
    output: Output, name: str, metrics: DataFrame, model_path: str
) -> None:
    """Publish ``<name>_quality``: one row with the holdout metrics and the saved model's path."""
    output.publish(f"{name}_quality", metrics.withColumn("model_path", lit(model_path)))
