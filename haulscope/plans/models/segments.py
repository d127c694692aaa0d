"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    expm1,
    floor,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from haulscope.functions.chance import DEFAULT_SEED
from haulscope.functions.dates import days_between
from haulscope.functions.numbers import sum_columns, amount_or_zero
from haulscope.session import run_concurrently
from haulscope.sources.catalog import Source, read_tables
from haulscope.sources.published import Output
from haulscope.sources.scratch import materialize

NUM_SEGMENTS = 5
RFM_FEATURES = ("recency_days", "order_count", "spend")

# Cell size, in standard deviations, of the grid used to pre-aggregate customers for clustering.
GRID_STEP = 0.05
NUM_RESTARTS = 3


def segment_customers(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    segments: int = NUM_SEGMENTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster customers with orders using k-means on standardized, log-transformed RFM features.

    Segments are numbered in ascending order of spend. Publishes the assignments as
    ``customer_segments``, and each segment's centroid and size as ``segment_centres``.
    """
    rfm = materialize(
        _compute_rfm_features(
            *read_tables(spark, source, "customers", "customer_orders")
        )
    )
    features = _standardize_features(rfm)
    distances = array(
        *(
            sum_columns(
                (feature - coordinate) ** 2
                for feature, coordinate in zip(features, centroid)
            )
            for centroid in _fit_centroids(rfm, features, segments, seed)
        )
    )
    nearest_segment = (array_position(distances, array_min(distances)) - 1).cast("int")

    output = Output(spark, output_dir)
    assignments = output.publish(
        "customer_segments", rfm.withColumn("segment", nearest_segment)
    )
    centroids = assignments.groupBy("segment").agg(
        count("*").alias("customers"),
        *(
            avg(feature).alias(f"centre_{name}")
            for name, feature in zip(RFM_FEATURES, features)
        ),
        *(expm1(avg(log1p(name))).alias(f"typical_{name}") for name in RFM_FEATURES),
    )
    output.publish("segment_centres", centroids)
    return assignments


def _compute_rfm_features(customers: DataFrame, orders: DataFrame) -> DataFrame:
    amount = F.col("total_amount")
    max_order_date = orders.agg(F.max("order_date")).scalar()
    return (
        orders.groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            count("*").alias("order_count"),
            amount_or_zero(F.sum(when(amount > 0, amount))).alias("spend"),
        )
        .join(customers, "customer_id", "left_semi")
        .withColumn("recency_days", days_between("last_order", max_order_date))
        .select("customer_id", *RFM_FEATURES)
    )


def _standardize_features(rfm: DataFrame) -> list[Column]:
    """Return the z-score of ``ln(1 + value)`` for each feature, or 0 for a constant feature."""
    log_features = [log1p(name) for name in RFM_FEATURES]
    stats = rfm.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in log_features
        )
    ).first()
    return [
        (col - mean) / stddev if has_variance else lit(0.0)
        for col, (mean, stddev, has_variance) in zip(log_features, stats)
    ]


def _fit_centroids(
    rfm: DataFrame, features: list[Column], segments: int, seed: int
) -> list[list[float]]:
    """Return the centroids of the lowest-cost k-means restart, sorted by spend."""
    cells = materialize(
        rfm.groupBy(
            array(*(floor(feature / GRID_STEP) for feature in features)).alias("cell")
        ).agg(
            array_to_vector(array(*map(avg, features))).alias("features"),
            count("*").alias("weight"),
        )
    )
    centroids = [cell.features.toArray() for cell in cells.take(segments + 1)]
    if len(centroids) > segments:
        params = {"k": segments, "weightCol": "weight", "maxIter": 60, "tol": 0.005}
        estimators = [
            KMeans(seed=seed + restart, **params) for restart in range(NUM_RESTARTS)
        ]
        models = run_concurrently(
            rfm.sparkSession, lambda kmeans: kmeans.fit(cells), estimators
        )
        centroids = min(
            models, key=lambda model: model.summary.trainingCost
        ).clusterCenters()
    sorted_centroids = sorted(
        (centroid.tolist() for centroid in centroids), key=lambda c: c[::-1]
    )
    return sorted_centroids or [[0.0] * len(features)]
