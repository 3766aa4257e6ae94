"""K-means on integer vectors, using a pivot table to prune most centroid distance computations.

Each vector's distances to a few fixed pivots are precomputed (Micó, Oncina and Vidal, "A new version of the
nearest-neighbour approximating and eliminating search algorithm", 1994). By the triangle inequality, the difference
between a vector's and a centroid's distances to any pivot is a lower bound on the distance between them. Each
iteration visits a vector's candidate centroids in lower-bound order, computes exact squared distances, and stops once
the bound exceeds the best distance so far.

All results are integers, so they are independent of summation order. An iteration scans the materialized table once,
and each task emits only one partial sum per centroid and coordinate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    expr,
    floor,
    forall,
    lit,
    sha2,
    size,
    transform,
)

from roadband.llm.frames import add_arrow_columns, column, settle
from roadband.workspace import create_small_dataframe

# Approximate number of candidate vectors sampled per pivot.
CANDIDATES_PER_PIVOT = 16

# Lower bounds are reduced by this fraction of their input distances, which far exceeds any rounding error.
BOUND_TOLERANCE = 1e-12

BOUNDS_PER_BATCH = 1 << 21

MAX_CENTROID_VALUES = 1 << 23

LONG_LIMIT = 2**63


@dataclass(frozen=True)
class Clustering:
    """Cluster assignments and per-cluster statistics.

    ``members`` has one row per vector: its id, ``cluster``, squared ``distance`` and ``n_compared``, the number of
    centroids that were not pruned in the final pass.

    ``clusters`` has one row per cluster: ``cluster``, ``centroid``, ``cluster_size``, ``cluster_inertia`` (the sum of
    its squared distances) and ``inertia`` (the total over all clusters). Distances and sums that overflow a long are
    null.
    """

    members: DataFrame
    clusters: DataFrame


def cluster_vectors(
    vectors_df: DataFrame,
    dimensions: int,
    clusters: int,
    rounds: int = 10,
    scale: int = 1024,
    pivots: int = 16,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Clustering:
    """Quantize each component ``x`` to ``floor(scale * x)``, run ``rounds`` k-means iterations, then assign clusters.

    The initial centroids are the vectors with the lowest SHA-256 of ``seed:id``, in hash order. Null ids sort last, and
    vectors with the same id are ordered by their components. Each vector is assigned to its nearest centroid, with ties
    going to the lower cluster id. Each centroid is then updated to the floor of its cluster's mean, or left unchanged
    if the cluster is empty. With fewer vectors than ``clusters`` there are fewer centroids, and empty input gives empty
    results. ``pivots`` only affects performance.

    A vector is dropped if it is null, its length differs from ``dimensions``, or any component is null, non-finite or
    overflows a long when quantized. Duplicate rows are counted separately. Other columns are ignored, regardless of
    their names.
    """
    if min(dimensions, clusters, pivots) < 1:
        raise ValueError("dimensions, clusters and pivots must be at least 1")
    points_df = _quantize_vectors(
        vectors_df, dimensions, scale, id_column, vector_column
    )
    sample_hash = sha2(concat(lit(f"{seed}:"), col("id").cast("string")), 256)
    hash_ordered_df = points_df.select(sample_hash.alias("draw"), "point").orderBy(
        asc_nulls_last("draw"), "point"
    )
    sample_rows = hash_ordered_df.limit(
        max(clusters, CANDIDATES_PER_PIVOT * pivots)
    ).collect()
    sample = np.array([row.point for row in sample_rows], np.int64).reshape(
        -1, dimensions
    )

    pivot_vectors = _select_farthest_pivots(sample, pivots)
    centroids = sample[:clusters]
    pivot_distances_df = _add_pivot_distances(points_df, pivot_vectors)
    for _ in range(rounds):
        previous_centroids = centroids
        centroids = _update_centroids(
            pivot_distances_df, _CentroidIndex(centroids, pivot_vectors)
        )
        if np.array_equal(previous_centroids, centroids):
            break
    members_df = _assign_clusters(
        pivot_distances_df, _CentroidIndex(centroids, pivot_vectors)
    )
    return Clustering(
        members_df.withColumnRenamed("id", id_column),
        _summarize_clusters(members_df, centroids),
    )


def assign_vectors(
    vectors_df: DataFrame,
    clusters: DataFrame,
    scale: int = 1024,
    pivots: int = 16,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Clustering:
    """Assign vectors to the saved ``clusters`` of an earlier run at the same ``scale``, without updating centroids.

    Pivots are selected from the centroids. Ties, duplicate rows, invalid vectors and other columns are handled as in
    :func:`cluster_vectors`. Sizes and inertias are computed from the given vectors. Cluster ids must be consecutive
    from 0. The centroids are sent to every task, so they are limited to ``MAX_CENTROID_VALUES`` components in total.
    """
    num_clusters, dimensions = clusters.agg(count("*"), F.max(size("centroid"))).first()
    if pivots < 1 or not 0 < num_clusters * (dimensions or 0) <= MAX_CENTROID_VALUES:
        raise ValueError(
            f"there must be a pivot, and centroids of 1 to {MAX_CENTROID_VALUES} components in all"
        )
    centroid_table = (
        clusters.select("cluster", "centroid")
        .where(size("centroid") == dimensions)
        .toArrow()
        .sort_by("cluster")
    )
    if centroid_table["cluster"].to_pylist() != list(range(num_clusters)):
        raise ValueError(
            "the centroids must be of one length, and numbered from 0 without gaps"
        )

    centroids = _to_matrix(centroid_table["centroid"].combine_chunks())
    pivot_vectors = _select_farthest_pivots(centroids, pivots)
    pivot_distances_df = _add_pivot_distances(
        _quantize_vectors(vectors_df, dimensions, scale, id_column, vector_column),
        pivot_vectors,
    )
    members_df = _assign_clusters(
        pivot_distances_df, _CentroidIndex(centroids, pivot_vectors)
    )
    return Clustering(
        members_df.withColumnRenamed("id", id_column),
        _summarize_clusters(members_df, centroids),
    )


class _CentroidIndex:
    """Nearest-centroid index holding one iteration's centroids and their distances to the pivots."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray) -> None:
        self.centroids = centroids
        self.to_pivots = _compute_pivot_distances(centroids, pivots)

    def nearest(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each chunk of the pivot table with its points, cluster ids, squared distances and comparison counts."""
        chunk_size = max(1, BOUNDS_PER_BATCH // max(len(self.centroids), 1))
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            points, centroids = _widen_to_avoid_overflow(
                _to_matrix(chunk["point"]), self.centroids
            )
            yield chunk, points, *self._eliminate(
                points, centroids, self._squared_bounds(_to_matrix(chunk["to_pivots"]))
            )

    def _squared_bounds(self, pivot_distances: np.ndarray) -> np.ndarray:
        bounds = np.zeros((len(pivot_distances), len(self.centroids)))
        for point_distances, centroid_distances in zip(
            pivot_distances.T, self.to_pivots.T
        ):
            np.maximum(
                bounds,
                np.abs(point_distances[:, None] - centroid_distances),
                out=bounds,
            )
        tolerance = BOUND_TOLERANCE * (
            pivot_distances.max(axis=1)[:, None] + self.to_pivots.max(axis=1)
        )
        return np.maximum(bounds - tolerance, 0) ** 2

    @staticmethod
    def _eliminate(
        points: np.ndarray, centroids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        order = np.argsort(bounds, axis=1, kind="stable")
        active_rows = np.arange(len(points))
        cluster_ids = order[:, 0].copy()
        num_compared = np.ones(len(points), np.int32)
        best_distances = _squared_norms(points - centroids[cluster_ids])
        for candidates in order.T[1:]:
            active_rows = active_rows[
                bounds[active_rows, candidates[active_rows]]
                <= best_distances[active_rows].astype(np.float64)
            ]
            if not len(active_rows):
                break
            candidate_ids = candidates[active_rows]
            distances = _squared_norms(points[active_rows] - centroids[candidate_ids])
            is_better = (distances < best_distances[active_rows]) | (
                (distances == best_distances[active_rows])
                & (candidate_ids < cluster_ids[active_rows])
            )
            (
                cluster_ids[active_rows[is_better]],
                best_distances[active_rows[is_better]],
            ) = (candidate_ids[is_better], distances[is_better])
            num_compared[active_rows] += 1
        return cluster_ids, best_distances, num_compared


def _quantize_vectors(
    vectors_df: DataFrame,
    dimensions: int,
    scale: int,
    id_column: str,
    vector_column: str,
) -> DataFrame:
    vector = column(vector_column).cast("array<double>")
    fits_in_long = forall(
        vector,
        lambda value: coalesce(F.abs(value * scale) < float(LONG_LIMIT), lit(False)),
    )
    point = transform(vector, lambda value: floor(value * scale))
    return (
        vectors_df.where((size(vector) == dimensions) & fits_in_long)
        .select(column(id_column), point)
        .toDF("id", "point")
    )


def _select_farthest_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal: each is the vector farthest from all previously selected pivots."""
    pivot_indices = []
    min_distances = np.full(len(sample), np.inf)
    while len(pivot_indices) < num_pivots and min_distances.any():
        pivot_indices.append(int(min_distances.argmax()))
        min_distances = np.minimum(
            min_distances,
            _compute_pivot_distances(sample, sample[pivot_indices[-1:]])[:, 0],
        )
    return sample[pivot_indices]


def _add_pivot_distances(points_df: DataFrame, pivots: np.ndarray) -> DataFrame:
    def compute_distances(vectors: pa.Array) -> list[pa.Array]:
        return [
            pa.FixedSizeListArray.from_arrays(
                _compute_pivot_distances(_to_matrix(vectors), pivots).ravel(),
                len(pivots),
            )
        ]

    return settle(
        add_arrow_columns(
            points_df, col("point"), compute_distances, "to_pivots array<double>"
        ),
        "pivot-table",
    ).rows


def _update_centroids(
    pivot_distances_df: DataFrame, index: _CentroidIndex
) -> np.ndarray:
    """Compute the next iteration's centroids. Cluster sizes are accumulated as an extra coordinate."""
    shape = len(index.centroids), index.centroids.shape[1] + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, object)
        for _, points, cluster_ids, _, _ in index.nearest(batches):
            order = np.argsort(cluster_ids)
            unique_ids, starts, counts = np.unique(
                cluster_ids[order], return_index=True, return_counts=True
            )
            sums[unique_ids] += np.column_stack(
                [np.add.reduceat(points[order], starts), counts]
            ).astype(object)
        nonzero_cells = np.flatnonzero(sums)
        yield pa.record_batch(
            {
                "cell": nonzero_cells,
                "sum": pa.array(
                    sums.ravel()[nonzero_cells].tolist(), pa.decimal128(38)
                ),
            }
        )

    totals = np.zeros(shape, object)
    partial_sums_df = pivot_distances_df.drop("id").mapInArrow(
        compute_partial_sums, "cell bigint, sum decimal(38, 0)"
    )
    for cell, total in partial_sums_df.groupBy("cell").sum("sum").collect():
        totals.flat[cell] = int(total)
    counts = totals[:, -1:]
    return np.where(
        counts > 0, totals[:, :-1] // np.maximum(counts, 1), index.centroids
    ).astype(np.int64)


def _assign_clusters(pivot_distances_df: DataFrame, index: _CentroidIndex) -> DataFrame:
    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, _, cluster_ids, distances, num_compared in index.nearest(batches):
            overflow_mask = distances > LONG_LIMIT - 1
            nullable_distances = pa.array(
                np.where(overflow_mask, 0, distances).astype(np.int64),
                mask=overflow_mask,
            )
            output_columns = {
                "cluster": cluster_ids.astype(np.int32),
                "distance": nullable_distances,
                "n_compared": num_compared,
            }
            yield pa.record_batch({"id": chunk["id"], **output_columns})

    schema = f"id {pivot_distances_df.schema['id'].dataType.simpleString()}, cluster int, distance bigint, n_compared int"
    return settle(
        pivot_distances_df.mapInArrow(assign_partition, schema), "cluster-members"
    ).rows


def _summarize_clusters(members_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    distance = expr(f"coalesce(CAST(distance AS DECIMAL(28)), {LONG_LIMIT})")
    cluster_stats_df = members_df.groupBy("cluster").agg(
        count("*").alias("cluster_size"), F.sum(distance).alias("sum")
    )
    centroids_df = create_small_dataframe(
        members_df.sparkSession,
        enumerate(centroids.tolist()),
        "cluster int, centroid array<bigint>",
    )
    inertia_columns = {
        "cluster_inertia": col("sum"),
        "inertia": F.sum("sum").over(Window.partitionBy()),
    }
    summary_df = centroids_df.join(cluster_stats_df, "cluster", "left").fillna(
        0, ["cluster_size", "sum"]
    )
    return summary_df.withColumns(
        {name: value.try_cast("bigint") for name, value in inertia_columns.items()}
    ).drop("sum")


def _compute_pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix of shape ``(num_points, num_pivots)``."""
    points, pivots = _widen_to_avoid_overflow(points, pivots)
    squared_distances = np.array(
        [_squared_norms(points - pivot) for pivot in pivots], np.float64
    )
    return np.sqrt(squared_distances.reshape(len(pivots), len(points)).T)


def _widen_to_avoid_overflow(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both arrays to arbitrary-precision Python integers if a squared distance could overflow a long."""
    max_difference = sum(int(np.abs(matrix).max(initial=0)) for matrix in (left, right))
    if left.shape[1] * max_difference**2 < LONG_LIMIT:
        return left, right
    return left.astype(object), right.astype(object)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
