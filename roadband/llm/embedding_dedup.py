"""Near-duplicate detection for embeddings, using a pigeonhole similarity join over subspaces.

Unit vectors with cosine similarity at least t lie within a squared distance of 2 - 2t. After a rotation, their
coordinates are split into subspaces, and each subspace gets a share of that distance budget proportional to its
dimensions. A similar pair cannot exceed the budget in every subspace, so per-subspace range joins find every match.
Candidate pairs are verified in double precision.

Each range join partitions its subspace into a grid. A vector is assigned to one home cell and replicated to the
higher-numbered cells within range. Dense cells are split into tiles of bounded size, so a cluster of near duplicates is
spread over many tasks. A pair is counted only in the first subspace that finds it; subspace distances are computed on
integers so that all tasks agree on which one that is. Tiles emit match counts and a spanning forest, never all pairs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from math import ceil, log2
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    count_if,
    exists,
    expr,
    first,
    forall,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from roadband.llm.arrays import lengths_to_offsets
from roadband.llm.classes import (
    assign_duplicate_classes,
    row_order_key,
    build_spanning_forest,
)
from roadband.llm.frames import (
    add_arrow_columns,
    column,
    digest,
    enrich_from_lookup,
    settle,
)
from roadband.workspace import create_small_dataframe

# Rotated coordinates are quantized to multiples of 1 / GRID_STEPS, so their dot products are exact in single precision.
GRID_STEPS = 1024

HOME_ROWS_PER_BATCH = 128
PAIRS_PER_BATCH = 1 << 15

# Each side of a tile may hold this many times the rows of an average cell.
TILE_SLACK = 4

MATCH_SCHEMA = "content binary, links bigint, root binary"


@dataclass(frozen=True, eq=False)
class Subspaces:
    """The rotation matrix, each subspace's coordinates and squared radius, and each coordinate's grid boundaries."""

    rotation: np.ndarray
    coordinates: list[np.ndarray]
    budgets: np.ndarray
    cuts: tuple[np.ndarray, ...] = ()

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        return np.round(unit_vectors @ self.rotation * GRID_STEPS).astype(np.float32)

    def placements(self, points: np.ndarray) -> pa.Array:
        """Return each point's home cells and the cells it is replicated to. A cell id encodes its subspace."""
        per_subspace = [
            self._placements_in(subspace, points)
            for subspace in range(len(self.coordinates))
        ]
        point_ids, cell_ids, is_home = map(np.concatenate, zip(*per_subspace))
        order = np.argsort(point_ids, kind="stable")
        assignments = pa.StructArray.from_arrays(
            [cell_ids[order], is_home[order]], ["cell", "at_home"]
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(point_ids, minlength=len(points))),
            assignments,
        )

    def _placements_in(
        self, subspace: int, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        point_ids = np.arange(len(points))
        cell_ids = np.zeros(len(points), np.int64)
        sq_dist = np.zeros(len(points))
        home_cells = cell_ids.copy()
        for coordinate in self.coordinates[subspace]:
            cuts = self.cuts[coordinate]
            values = points[:, coordinate]
            home_cells = home_cells * (len(cuts) + 1) + np.searchsorted(cuts, values)
            below = np.append(-np.inf, cuts) - values[point_ids, None]
            above = values[point_ids, None] - np.append(cuts, np.inf)
            total = sq_dist[:, None] + np.maximum(np.maximum(below, above), 0) ** 2
            in_range, interval = np.nonzero(total <= self.budgets[subspace])
            point_ids = point_ids[in_range]
            cell_ids = cell_ids[in_range] * (len(cuts) + 1) + interval
            sq_dist = total[in_range, interval]
        mask = cell_ids >= home_cells[point_ids]
        return (
            point_ids[mask],
            cell_ids[mask] * len(self.coordinates) + subspace,
            (cell_ids == home_cells[point_ids])[mask],
        )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    subspace_dimensions: int = 8,
    cell_rows: int = 4096,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Match all vectors with cosine similarity of at least ``threshold``. The other parameters never affect recall.

    Returns one row per vector: its id, ``n_links`` (the number of other rows it matches directly), ``component_id``
    (the lowest id in its connected component), ``kept`` (whether it has that id) and ``component_size``.

    A vector that is null, empty or zero, or that contains a null or non-finite value, matches nothing. Vectors of
    different lengths never match. Exact duplicates match each other, even if they share an id. Null ids sort last, and
    distinct vectors with the same id are ordered by hash. Empty input produces an empty result.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    vector = column(vector_column)
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    content_hash = when(
        is_finite & exists(vector, lambda value: value != 0), digest(vector)
    )
    hashed_df = vectors.select(
        column(id_column).alias("id"),
        content_hash.alias("content"),
        vector.alias("vector"),
    )

    first_row_key = F.min(row_order_key(col("id"), col("content"))).alias("first")
    aggregations = (
        first_row_key,
        F.count("*").alias("copies"),
        first("vector").alias("vector"),
    )
    distinct_df = settle(
        hashed_df.where("content IS NOT NULL").groupBy("content").agg(*aggregations),
        "vectors",
    ).rows

    matches = [create_small_dataframe(vectors.sparkSession, [], MATCH_SCHEMA)]
    for length, count in (
        distinct_df.groupBy(size("vector")).count().where("count > 1").collect()
    ):
        same_length_df = distinct_df.where(size("vector") == length).select(
            "content", "copies", "vector"
        )
        subspaces = _build_subspaces(length, threshold, subspace_dimensions, seed)
        subspaces = _fit_grid(
            subspaces, same_length_df, ceil(log2(max(count / cell_rows, 1)))
        )
        matches.append(
            _range_join(
                _assign_tiles(same_length_df, subspaces, TILE_SLACK * cell_rows),
                subspaces,
                threshold,
            )
        )
    matches = settle(reduce(DataFrame.unionByName, matches), "vector-links").rows

    link_counts_df = matches.groupBy("content").agg(F.sum("links").alias("links"))
    linked_df = distinct_df.drop("vector").join(link_counts_df, "content", "left")
    components_df = assign_duplicate_classes(
        hashed_df.drop("vector"),
        linked_df,
        matches.select("content", "root").toDF("a", "b"),
    )
    return components_df.select(
        col("id").alias(id_column),
        expr("coalesce(links, 0) + coalesce(copies, 1) - 1").alias("n_links"),
        col("class_id").alias("component_id"),
        "kept",
        col("class_size").alias("component_size"),
    )


def _build_subspaces(
    vector_length: int, threshold: float, subspace_dimensions: int, seed: int
) -> Subspaces:
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((vector_length, vector_length))
    )
    coordinates = np.array_split(
        np.arange(vector_length), ceil(vector_length / subspace_dimensions)
    )
    sizes = np.array([len(part) for part in coordinates])
    # Allow for quantization error: rounding changes the difference of two coordinates by at most one step.
    radii = np.sqrt((2 - 2 * threshold) * sizes / vector_length) * GRID_STEPS + np.sqrt(
        sizes
    )
    return Subspaces(rotation, coordinates, np.ceil(radii**2))


def _fit_grid(subspaces: Subspaces, vectors: DataFrame, num_splits: int) -> Subspaces:
    """Bisect each subspace ``num_splits`` times, round-robin over its coordinates, at fitted normal quantiles."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = subspaces.project(_to_unit_vectors(batch["vector"])).astype(
                np.int64
            )
            sums = {
                "rows": np.full(points.shape[1], len(points)),
                "sum": points.sum(0),
                "squares": (points**2).sum(0),
            }
            yield pa.record_batch({"coordinate": np.arange(points.shape[1]), **sums})

    partial_sums_df = vectors.select("vector").mapInArrow(
        compute_moments, "coordinate long, rows long, sum long, squares long"
    )
    totals = sorted(
        partial_sums_df.groupBy("coordinate").sum("rows", "sum", "squares").collect()
    )
    cuts = []
    for coordinates in subspaces.coordinates:
        for position, coordinate in enumerate(coordinates):
            _, count, total, sum_squares = totals[coordinate]
            distribution = NormalDist(
                total / count, max(sum_squares / count - (total / count) ** 2, 1) ** 0.5
            )
            num_intervals = 2 ** len(range(position, num_splits, len(coordinates)))
            cuts.append(np.array(distribution.quantiles(num_intervals), float))
    return replace(subspaces, cuts=tuple(cuts))


def _assign_tiles(
    vectors: DataFrame, subspaces: Subspaces, rows_per_side: int
) -> DataFrame:
    """Replicate each vector to its tiles, each pairing a bucket of a cell's home rows with a bucket of all its rows."""

    def assign_cells(batch: pa.Array) -> list[pa.Array]:
        return [subspaces.placements(subspaces.project(_to_unit_vectors(batch)))]

    assigned_df = add_arrow_columns(
        vectors,
        col("vector"),
        assign_cells,
        "places array<struct<cell: bigint, at_home: boolean>>",
        1 << 17,
    )
    assigned_df = assigned_df.select(*vectors.columns, inline("places"))
    bucket_counts = F.ceil(count_if("at_home") / rows_per_side).alias("homes"), F.ceil(
        F.count("*") / rows_per_side
    ).alias("guests")
    cells = settle(
        assigned_df.groupBy(col("cell").alias("key"))
        .agg(*bucket_counts)
        .where("homes > 0"),
        "cells",
    )
    enriched_df = enrich_from_lookup(
        assigned_df,
        col("cell"),
        cells,
        lambda match: {name: match[name] for name in ("homes", "guests")},
    )

    def hash_bucket(count_column: str) -> Column:
        return pmod(xxhash64("content"), col(count_column))

    def build_tiles(count_column: str, make_tile: Callable[[Column], Column]) -> Column:
        return transform(
            sequence(lit(0).cast("bigint"), col(count_column) - 1), make_tile
        )

    probe_tiles = build_tiles(
        "homes",
        lambda bucket: struct(
            bucket.alias("home"), hash_bucket("guests").alias("guest")
        ),
    )
    home_tiles = build_tiles(
        "guests",
        lambda bucket: struct(
            hash_bucket("homes").alias("home"), bucket.alias("guest")
        ),
    )
    row_tiles = when(col("at_home"), array_union(probe_tiles, home_tiles)).otherwise(
        probe_tiles
    )
    exploded_df = enriched_df.select("*", inline(row_tiles))
    is_home_side = col("at_home") & (col("home") == hash_bucket("homes"))
    side_flags = is_home_side.alias("is_resident"), (
        col("guest") == hash_bucket("guests")
    ).alias("is_guest")
    return exploded_df.select(
        "cell", "home", "guest", "at_home", *side_flags, *vectors.columns
    )


def _range_join(tiles: DataFrame, subspaces: Subspaces, threshold: float) -> DataFrame:
    """Return each matched vector's number of matching rows and its component ``root``, both per tile."""

    def join_tile(tile: pa.Table) -> pa.Table:
        vectors = _to_scaled_matrix(tile["vector"].combine_chunks())
        copies = tile["copies"].to_numpy()
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        points = subspaces.project(vectors / norms[:, None])
        subspace = tile["cell"][0].as_py() % len(subspaces.coordinates)
        link_counts = np.zeros(len(tile), np.int64)
        root = np.arange(len(tile))
        for a, b in _generate_candidate_pairs(tile, points, subspaces, subspace):
            is_match = (
                np.einsum("ij,ij->i", vectors[a], vectors[b]) / (norms[a] * norms[b])
                >= threshold
            )
            a, b = a[is_match], b[is_match]
            np.add.at(link_counts, a, copies[b])
            np.add.at(link_counts, b, copies[a])
            merged_nodes, new_roots = build_spanning_forest(len(tile), root[a], root[b])
            root[merged_nodes] = new_roots
            root = root[root]
        matched_rows = np.flatnonzero(link_counts)
        hashes = tile["content"]
        return pa.table(
            {
                "content": hashes.take(matched_rows),
                "links": link_counts[matched_rows],
                "root": hashes.take(root[matched_rows]),
            }
        )

    return tiles.groupBy("cell", "home", "guest").applyInArrow(join_tile, MATCH_SCHEMA)


def _generate_candidate_pairs(
    tile: pa.Table, points: np.ndarray, subspaces: Subspaces, subspace: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of the tile's unique pairs that are within range in this subspace but in no earlier one."""
    coordinates = subspaces.coordinates[subspace]
    budget = subspaces.budgets[subspace]
    local_points = points[:, coordinates]
    is_home = tile["at_home"].to_numpy()
    rank = np.argsort(np.argsort(np.array(tile["content"].to_pylist(), "S16")))

    # Sort by the coordinate with the fewest grid splits, so only a contiguous slice of the probe rows is within range.
    sweep_order = np.argsort(local_points[:, -1])
    home_rows, probe_rows = (
        sweep_order[tile[side].to_numpy()[sweep_order]]
        for side in ("is_resident", "is_guest")
    )
    sq_norms = (local_points**2).sum(axis=1)
    augmented_probes = np.column_stack(
        [-2 * local_points[probe_rows], sq_norms[probe_rows]]
    ).T
    for start in range(0, len(home_rows), HOME_ROWS_PER_BATCH):
        batch = home_rows[start : start + HOME_ROWS_PER_BATCH]
        bounds = local_points[batch[[0, -1]], -1] + np.array([-1, 1]) * (
            np.sqrt(budget) + 1
        )
        low, high = np.searchsorted(local_points[probe_rows, -1], bounds)
        partial_dist = (
            np.column_stack([local_points[batch], np.ones(len(batch), np.float32)])
            @ augmented_probes[:, low:high]
        )
        in_range = np.flatnonzero(
            partial_dist <= (np.float32(budget) - sq_norms[batch])[:, None]
        )
        for offset in range(0, len(in_range), PAIRS_PER_BATCH):
            home_idx, probe_idx = np.divmod(
                in_range[offset : offset + PAIRS_PER_BATCH], high - low
            )
            a = batch[home_idx]
            b = probe_rows[low + probe_idx]
            is_canonical = ~is_home[b] | (rank[a] < rank[b])
            a, b = a[is_canonical], b[is_canonical]
            for earlier_coordinates, earlier_budget in zip(
                subspaces.coordinates[:subspace], subspaces.budgets
            ):
                earlier_points = points[
                    :, earlier_coordinates[0] : earlier_coordinates[-1] + 1
                ]
                out_of_range = ((earlier_points[a] - earlier_points[b]) ** 2).sum(
                    axis=1
                ) > earlier_budget
                a, b = a[out_of_range], b[out_of_range]
            yield a, b


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two so its squares cannot overflow or underflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
