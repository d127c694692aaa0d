import math
import re
from random import Random

import pytest

from haulscope.llm.clustering import (
    _cluster_sums,
    _choose_sum_type,
    assign_clusters,
    fit_centroids,
    quantize_embeddings,
)
from haulscope.llm.queries import embedding_clusters
from tests.llm.brute_force import sha256
from tests.llm.corpora import write_corpus
from tests.support import make_df, get_query_plan, read_source_rows, to_tuples


def compute_reference_clusters(folder: str) -> list[tuple]:
    vectors = dict(
        sorted(
            (vec_id, [math.floor(64 * x) for x in values])
            for vec_id, values in to_tuples(
                read_source_rows(folder, "embeddings"), "vec_id", "embedding"
            )
            if vec_id is not None and len(values or []) == 64
            if all(x is not None and math.isfinite(x) for x in values)
        )
    )
    centroids = [
        vectors[vec_id]
        for vec_id in sorted(vectors, key=lambda vec_id: sha256(f"1:{vec_id}"))[:16]
    ]

    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        distances = [
            sum((x - y) ** 2 for x, y in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(3):
        cluster_by_id = {
            vec_id: find_nearest_centroid(vector)[0]
            for vec_id, vector in vectors.items()
        }
        for cluster in set(cluster_by_id.values()):
            members = [
                vectors[vec_id]
                for vec_id in vectors
                if cluster_by_id[vec_id] == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    assignments = {
        vec_id: find_nearest_centroid(vector) for vec_id, vector in vectors.items()
    }
    inertias = [
        sum(
            distance
            for assigned, distance in assignments.values()
            if assigned == cluster_id
        )
        for cluster_id in range(16)
    ]
    return [
        (
            vec_id,
            cluster_id,
            distance,
            inertias[cluster_id],
            sum(inertias),
            sha256(",".join(map(str, centroids[cluster_id]))),
        )
        for vec_id, (cluster_id, distance) in assignments.items()
    ]


def test_sample_clusters_match_python_reference(spark, sample):
    assert sorted(
        to_tuples(embedding_clusters(spark, sample))
    ) == compute_reference_clusters(sample)


@pytest.mark.parametrize("n_vectors", [3, 90])
def test_handles_invalid_vectors_ties_and_empty_clusters(spark, tmp_path, n_vectors):
    rng, base_vector = Random(1), [-0.001] * 64
    rows = [
        (
            i - 2,
            [rng.choice([-1, 0, 1]) / 64 for _ in range(64)] if i % 2 else base_vector,
        )
        for i in range(n_vectors)
    ]
    invalid_vectors = [None, [], base_vector[1:], [*base_vector, 0.0]]
    invalid_vectors += [
        [invalid_value, *base_vector[1:]]
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    rows += [
        *enumerate(invalid_vectors, start=1000),
        (None, base_vector),
        rows[0],
        (0, [9e4] * 64),
    ]
    folder = write_corpus(tmp_path, embeddings=rows)
    actual = sorted(to_tuples(embedding_clusters(spark, folder)))
    assert actual == compute_reference_clusters(folder) and len(actual) == n_vectors


def test_int64_overflow_yields_null_instead_of_failing(spark):
    rows = [(1, [1.0]), (2, [3.0]), (3, [1e30]), (4, [1e30])]
    vectors_df = quantize_embeddings(
        make_df(spark, "vec_id long, embedding array<double>", rows), 1, 1
    )
    assert len(fit_centroids(vectors_df, n_clusters=2)) == 2
    assert sorted(to_tuples(assign_clusters(vectors_df, [[100], [2]]))) == [
        (1, 1, 1, 2, None),
        (2, 1, 1, 2, None),
        (3, 0, None, None, None),
        (4, 0, None, None, None),
    ]


def test_means_are_exact_when_sums_exceed_int64(spark):
    points = [[2**62 + i * i, -(2**63) + i * i] for i in range(4)]
    vectors_df = make_df(
        spark, "vec_id long, vector array<long>", list(enumerate(points))
    )
    assert fit_centroids(vectors_df, n_clusters=1) == [
        [sum(column) // 4 for column in zip(*points)]
    ]


def test_cluster_sums_use_codegen_for_partial_and_final_aggregation(spark):
    vectors_df = make_df(
        spark, "vec_id long, vector array<long>", [(i, [i] * 64) for i in range(5)]
    )
    sums_df = _cluster_sums(
        vectors_df, [[0] * 64, [3] * 64], _choose_sum_type(vectors_df)
    )
    assert sorted(row[:3] for row in sums_df.collect()) == [(0, 2, 1), (1, 3, 9)]
    assert len(re.findall(r"\* HashAggregate", get_query_plan(sums_df))) == 2
