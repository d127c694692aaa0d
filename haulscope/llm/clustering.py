"""Lloyd's k-means on integer vectors, implemented entirely with Spark expressions.

Embeddings are quantized to integers up front. Distances and means are then exact, so the clusters
are deterministic regardless of partitioning, row order or task retries.

Centroids are embedded in the query plan as a literal. ``zip_with`` and ``aggregate`` compute a
vector's distance to each centroid, and ``array_min`` selects the nearest. Centroids are updated
from per-dimension sums with map-side partial aggregation, so each iteration shuffles one row per
cluster per task and never the vectors themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    count,
    expr,
    floor,
    forall,
    lit,
    nullif,
    sha2,
    struct,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zeroifnull,
    zip_with,
)

from haulscope.llm.corpus import deduplicate_by_id
from haulscope.llm.steps import checkpoint_to_storage

Centroids = Sequence[Sequence[int]]

N_CLUSTERS = 16
N_ITERATIONS = 3
MAX_LONG = 2**63 - 1


def quantize_embeddings(
    embeddings: DataFrame, dimensions: int, scale: int
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each component x quantized to ``floor(scale * x)``.

    Rows are dropped if the id is null, or if the embedding is null, has the wrong dimension, or
    contains a null, infinite or NaN component. Rows are deduplicated by id, keeping the valid
    vector that sorts last. Other columns are ignored.
    """
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < float("inf"))
    valid_df = embeddings.filter((F.size(components) == dimensions) & is_finite)
    vector = transform(components, lambda x: floor(x * scale)).alias("vector")
    return deduplicate_by_id(
        checkpoint_to_storage(valid_df.select("vec_id", vector)), "vec_id", "vector"
    )


def fit_centroids(
    vectors: DataFrame,
    n_clusters: int = N_CLUSTERS,
    n_iterations: int = N_ITERATIONS,
    seed: int = 1,
) -> Centroids:
    """Return the centroids after up to ``n_iterations`` of k-means, using floored cluster means.

    Centroids are initialized to the vectors with the lowest SHA-256 of ``<seed>:<vec_id>``, in hash
    order. With fewer vectors than clusters there is one centroid per vector, so empty input yields
    none. An empty cluster keeps its previous centroid. Means are exact however large the sums are.
    """
    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    candidates_df = vectors.select(sample_key.alias("draw"), "vector").orderBy("draw")
    centroids = [row.vector for row in candidates_df.take(n_clusters)]
    sum_type = _choose_sum_type(vectors)
    for _ in range(n_iterations):
        new_centroids = list(centroids)
        for cluster, size, *totals in _cluster_sums(
            vectors, centroids, sum_type
        ).collect():
            new_centroids[cluster] = [int(total) // size for total in totals]
        if new_centroids == centroids:
            break
        centroids = new_centroids
    return centroids


def assign_clusters(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """Return ``vec_id``, ``cluster``, ``distance``, ``cluster_inertia`` and ``inertia`` per vector.

    The cluster is the index of the nearest centroid. Ties go to the lowest index, so identical
    vectors share a cluster. Distances are squared Euclidean; the inertias are their sums over the
    cluster and over all vectors. A metric that overflows 64 bits is null, and an overflowing
    distance ranks as the farthest.
    """
    nearest_df = vectors.select("vec_id", _nearest_centroid(centroids).alias("nearest"))
    assigned_df = checkpoint_to_storage(
        nearest_df.select("vec_id", "nearest.cluster", "nearest.distance")
    )
    totals_df = assigned_df.groupBy("cluster").agg(
        F.sum(col("distance").cast("decimal(28,0)"))
    )
    inertias = dict.fromkeys(range(len(centroids)), 0) | dict(totals_df.collect())
    metrics = {
        "distance": col("distance"),
        "cluster_inertia": expr(_long_array_sql(inertias.values()))[col("cluster")],
        "inertia": expr(_long_array_sql([sum(inertias.values())]))[0],
    }
    return assigned_df.withColumns(
        {name: nullif(metric, lit(MAX_LONG)) for name, metric in metrics.items()}
    )


def _choose_sum_type(vectors: DataFrame) -> str:
    """Return the cheapest data type that can sum the vector components without overflow."""
    bounds = F.min(array_min("vector")), F.max(array_max("vector"))
    row_count, min_value, max_value = vectors.agg(
        count("*"), *map(zeroifnull, bounds)
    ).first()
    return (
        "bigint"
        if row_count * max(-min_value, max_value) <= MAX_LONG
        else "decimal(38,0)"
    )


def _cluster_sums(vectors: DataFrame, centroids: Centroids, sum_type: str) -> DataFrame:
    """Return the index, size and per-dimension sums of each non-empty cluster.

    Whole-stage codegen only applies to aggregates within ``spark.sql.codegen.maxFields`` (default
    100). A plain integer sum uses one buffer field, whereas an overflow-safe sum uses two.
    """
    dimensions = range(len(centroids[0]) if centroids else 0)
    sums = (expr(f"sum(CAST(vector[{index}] AS {sum_type}))") for index in dimensions)
    return vectors.groupBy(_nearest_centroid(centroids)["cluster"]).agg(
        count("*"), *sums
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a (``distance``, ``cluster``) struct for the centroid nearest to column ``vector``."""

    def score_centroid(centroid: Column, index: Column) -> Column:
        diffs = zip_with("vector", centroid, lambda x, y: try_subtract(x, y))
        distance = aggregate(
            diffs,
            lit(0).cast("bigint"),
            lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
        )
        return struct(
            coalesce(distance, lit(MAX_LONG)).alias("distance"), index.alias("cluster")
        )

    centroids_lit = expr(f"array({', '.join(map(_long_array_sql, centroids))})")
    return array_min(
        transform(centroids_lit.cast("array<array<bigint>>"), score_centroid)
    )


def _long_array_sql(values: Iterable[int]) -> str:
    """Build the SQL for a bigint array literal, capping each value at ``MAX_LONG``."""
    elements_sql = ", ".join(f"{min(value, MAX_LONG)}L" for value in values)
    return f"CAST(array({elements_sql}) AS array<bigint>)"
