import hashlib
from math import floor, inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest

from roadband.llm import queries
from roadband.llm.clustering import assign_vectors, cluster_vectors
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import table

SCHEMA = "vec_id bigint, embedding array<double>, cluster string, point string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force_clusters(
    vectors: list[tuple], num_clusters: int, rounds: int, seed: int
) -> tuple[list[tuple], list[list[int]]]:
    """Run brute-force k-means and return the (id, cluster, squared distance) rows and the centroids."""
    ids = [vec_id for vec_id, _ in vectors]
    points = np.array(
        [[floor(1024 * x) for x in vector] for _, vector in vectors], object
    )
    candidates = sorted(
        (vec_id is None, sha256(f"{seed}:{vec_id}"), list(point))
        for vec_id, point in zip(ids, points)
    )
    centroids = [point for *_, point in candidates[:num_clusters]]
    for remaining in range(rounds, -1, -1):
        distances = np.array(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )
        nearest = distances.argmin(axis=0)
        for cluster in set(nearest.tolist()) if remaining else ():
            members = points[nearest == cluster]
            centroids[cluster] = list(members.sum(axis=0) // len(members))
    return list(zip(ids, nearest.tolist(), distances.min(axis=0))), centroids


def test_clustering_matches_brute_force_with_fewer_distance_computations(spark):
    rng = np.random.default_rng(25)
    points = rng.normal(0, 5, (12, 6))[rng.integers(0, 12, 600)] + rng.normal(
        0, 0.3, (600, 6)
    )
    vectors = list(enumerate(points.tolist()))
    result = cluster_vectors(
        table(spark, vectors, SCHEMA),
        dimensions=6,
        clusters=12,
        rounds=3,
        pivots=8,
        seed=1,
    )
    members, centroids = brute_force_clusters(vectors, 12, 3, 1)
    assert_rows_equal(result.members.drop("n_compared"), members)
    assert_rows_equal(
        result.clusters.select("cluster", "centroid"), list(enumerate(centroids))
    )
    assert result.members.groupBy().avg("n_compared").first()[0] < 12 / 3


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    grid = [(3 * x + y, [x / 512, -y / 512]) for x in range(3) for y in range(3)]
    valid = [*grid, *grid[:4], (4, [0.0, 0.0]), (None, [1 / 1024, -1 / 1024])]
    invalid = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [nan, 1.0],
        [1.0, -inf],
        [1e300, 0.0],
    ]
    result = cluster_vectors(
        table(spark, valid + list(enumerate(invalid, 50)), SCHEMA),
        2,
        clusters=7,
        rounds=2,
    )
    members, centroids = brute_force_clusters(valid, 7, 2, 0)
    assert_rows_equal(result.members.drop("n_compared"), members)

    distances = [
        [distance for _, label, distance in members if label == cluster]
        for cluster in range(7)
    ]
    summary = [
        (i, centroids[i], len(dists), sum(dists), sum(map(sum, distances)))
        for i, dists in enumerate(distances)
    ]
    assert_rows_equal(result.clusters, summary)


def test_large_components_stay_exact_and_overflowing_distances_are_null(spark):
    vectors = list(
        enumerate(
            [
                [4e15, 1.0],
                [4e15, 1.001],
                [4e15, 1.5],
                [-4e15, 0.0],
                [0.0, 0.0],
                [1.0, 4e15],
            ]
        )
    )
    result = cluster_vectors(table(spark, vectors, SCHEMA), 2, clusters=2, rounds=2)
    members, _ = brute_force_clusters(vectors, 2, 2, 0)
    assert_rows_equal(
        result.members.drop("n_compared"),
        [(*row, dist if dist < 2**63 else None) for *row, dist in members],
    )
    assert rows(result.clusters.select("inertia")) == [(None,)] * 2


@pytest.mark.parametrize("count", [0, 1])
def test_fewer_vectors_than_clusters(spark, count):
    result = cluster_vectors(table(spark, [(7, [0.5])] * count, SCHEMA), 1, clusters=3)
    assert (
        rows(result.members) == [(7, 0, 0, 1)] * count
        and rows(result.clusters) == [(0, (512,), 1, 0, 0)] * count
    )


def test_assigns_new_vectors_to_nearest_saved_centroid(spark):
    rng = np.random.default_rng(26)
    centroids = rng.integers(-3, 4, (20, 3))
    points = rng.integers(-5, 6, (300, 3))
    centroids_df = spark.createDataFrame(
        list(enumerate(centroids.tolist()))[::-1], "cluster int, centroid array<bigint>"
    )
    vectors_df = table(
        spark,
        [
            *enumerate((points / 1024).tolist()),
            (-1, None),
            (-2, [1.0]),
            (-3, [nan] * 3),
        ],
        SCHEMA,
    )

    result = assign_vectors(vectors_df, centroids_df, pivots=4)
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    expected = list(
        zip(
            range(300),
            distances.argmin(axis=1).tolist(),
            distances.min(axis=1).tolist(),
        )
    )
    assert_rows_equal(result.members.drop("n_compared"), expected)
    assert_rows_equal(result.clusters.select("cluster", "centroid"), centroids_df)

    assert rows(assign_vectors(table(spark, [], SCHEMA), centroids_df).members) == []
    for incomplete_df in (centroids_df.limit(0), centroids_df.where("cluster != 3")):
        with pytest.raises(ValueError, match="centroids"):
            assign_vectors(vectors_df, incomplete_df)


def test_embedding_clusters_query_matches_brute_force(spark, typical_dir):
    vectors = rows(
        pq.read_table(
            f"{typical_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
        )
    )
    members, centroids = brute_force_clusters(vectors, 8, 10, 3)
    inertias = [
        sum(distance for _, label, distance in members if label == cluster)
        for cluster in range(8)
    ]
    hashes = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*member, inertias[member[1]], sum(inertias), hashes[member[1]])
        for member in members
    ]
    assert_rows_equal(
        queries.embedding_clusters(spark, typical_dir).drop("n_compared"), expected
    )
