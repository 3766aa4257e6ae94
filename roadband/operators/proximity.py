"""Exact distance joins that avoid enumerating all pairs of points in dense areas.

When two bounding boxes are entirely in or entirely out of range, all their point pairs are accepted or pruned at once.
Only boxes that straddle the range boundary are expanded and rechecked, so the cost scales with that boundary rather
than with the number of pairs.
"""

import math
from collections.abc import Callable, Mapping
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, when

from roadband.operators.boxes import (
    DENSE_NODE_THRESHOLD,
    SPATIAL_AXES,
    TIME_AXIS,
    Box,
    Grid,
    ProximityThreshold,
    extent,
)
from roadband.operators.skew import lookup_join
from roadband.workspace import MaterializedTable, materialize

# Neighbouring cells are found by joining on a coarser grid, whose cells are this many times wider.
COARSE_CELL_FACTOR = 6


def aggregate_within_radius(
    centres_df: DataFrame,
    points_df: DataFrame,
    radius: float,
    measures: Mapping[str, Callable[[str], Column]],
    crowded: int = DENSE_NODE_THRESHOLD,
) -> DataFrame:
    """Aggregate ``measures`` over all points at most ``radius`` from each centre. Centres with no matches are omitted.

    Both inputs have ``x``, ``y`` and ``z`` columns. ``measures`` maps columns of ``points_df`` to the functions that
    merge them, such as ``F.sum`` or ``F.max``. Centres are deduplicated and points pre-aggregated before any join.
    """
    threshold = ProximityThreshold(radius)
    grid = Grid(dict.fromkeys(SPATIAL_AXES, 2 * radius))
    centre_box = Box.of_point(SPATIAL_AXES)
    point_box = Box.of_point(SPATIAL_AXES, "point_")
    node_box = Box.of_node(SPATIAL_AXES)
    measure_aggs = [agg_func(name).alias(name) for name, agg_func in measures.items()]

    def aggregate_by_location(df: DataFrame) -> DataFrame:
        return df.groupBy(*SPATIAL_AXES).agg(*measure_aggs)

    cell_points = materialize(
        aggregate_by_location(points_df).withColumn("node", grid.cell()), "points"
    )
    # The (centre, node) pairs that still have to be searched.
    pending_df = grid.cover(
        centres_df.select(*SPATIAL_AXES).distinct(),
        centre_box.widened(threshold.margins),
        "parent",
    )
    partial_results = []
    for depth in count(2, 2):
        leaves, cell_points = grid.open(cell_points, depth, crowded)
        leaf_points_df = leaves.rows.drop("node").withColumnsRenamed(
            {axis: f"point_{axis}" for axis in SPATIAL_AXES}
        )
        candidates_df = lookup_join(
            pending_df, leaf_points_df, ["parent"], lookup_size=leaves.size
        )
        partial_results.append(
            aggregate_by_location(
                candidates_df.where(threshold.must_hold(centre_box, point_box))
            )
        )
        if not cell_points.size:
            return aggregate_by_location(reduce(DataFrame.unionByName, partial_results))

        boxes = materialize(
            cell_points.rows.groupBy("parent", "node").agg(
                *extent(SPATIAL_AXES), *measure_aggs
            ),
            "boxes",
        )
        candidates_df = lookup_join(
            pending_df, boxes.rows, ["parent"], lookup_size=boxes.size
        )
        fully_in_range = threshold.must_hold(centre_box, node_box)
        partial_results.append(
            aggregate_by_location(candidates_df.where(fully_in_range))
        )
        boundary_df = candidates_df.where(
            threshold.may_hold(centre_box, node_box) & ~fully_in_range
        )
        pending_df = materialize(
            boundary_df.select(*SPATIAL_AXES, col("node").alias("parent")), "pending"
        ).rows


def build_proximity_edges(
    points_df: DataFrame,
    radius: float,
    period: float,
    crowded: int = DENSE_NODE_THRESHOLD,
) -> DataFrame:
    """Build edges ``(a, b)`` such that two ids are connected if and only if a chain of in-range points links them.

    ``points_df`` has ``id``, ``x``, ``y``, ``z`` and ``t`` columns. Two points are in range if they are at most
    ``radius`` apart in space and ``period`` apart in time. Cells are small enough that all points in a cell are in range
    of each other, so each id only needs an edge to its cell's minimum id, and a pair of cells needs only one edge
    (Gan and Tao, "DBSCAN Revisited", 2015).
    """
    threshold = ProximityThreshold(radius, period)
    grid = Grid(
        {TIME_AXIS: period}
        | dict.fromkeys(SPATIAL_AXES, 0.999 * radius / math.sqrt(len(SPATIAL_AXES)))
    )
    cell_points = materialize(
        points_df.select("id", *grid.sides).distinct().withColumn("node", grid.cell()),
        "points",
    )

    id_aggs = F.min("id").alias("first"), (F.min("id") != F.max("id")).alias(
        "is_shared"
    )
    cells = cell_points.rows.groupBy("node").agg(*id_aggs, *extent(grid.sides))
    cells = materialize(cells, "cells", shared=count_if("is_shared"))
    multi_id_cells_df = cells.rows.where("is_shared").select("node", "first")
    intra_cell_df = lookup_join(
        cell_points.rows,
        multi_id_cells_df,
        ["node"],
        lookup_size=cells.measures["shared"],
    )

    candidates_df = _neighbour_cell_pairs(cells.rows.drop("is_shared"), grid, threshold)
    inter_cell_df = _verify_candidate_pairs(
        candidates_df, cell_points, grid, threshold, crowded
    )
    return inter_cell_df.unionByName(
        intra_cell_df.select(col("id").alias("a"), col("first").alias("b"))
    )


def _neighbour_cell_pairs(
    cells_df: DataFrame, grid: Grid, threshold: ProximityThreshold
) -> DataFrame:
    """Return each pair of nearby cells once, with their minimum ids as ``a`` and ``b``.

    The join key is a coarse cell, which contains a bounded number of cells and so limits skew.
    """
    coarse_grid = grid.scaled(COARSE_CELL_FACTOR)
    left_df = coarse_grid.cover(
        _prefix_columns(cells_df, "a_"),
        Box.of_node(grid.sides, "a_").widened(threshold.margins),
        "area",
    )
    right_df = _prefix_columns(cells_df, "b_").withColumn(
        "area", coarse_grid.cell(prefix="b_low_")
    )
    pairs_df = left_df.join(right_df, "area").where(
        "a_node < b_node AND a_first != b_first"
    )
    return pairs_df.withColumnsRenamed({"a_first": "a", "b_first": "b"})


def _verify_candidate_pairs(
    pairs_df: DataFrame,
    points: MaterializedTable,
    grid: Grid,
    threshold: ProximityThreshold,
    crowded: int,
) -> DataFrame:
    """Return ``(a, b)`` for the node pairs with two points in range. The search for a pair stops at its first match."""
    axes = list(grid.sides)
    box_a = Box.of_node(axes, "a_")
    box_b = Box.of_node(axes, "b_")
    # Confirmed pairs get null parents, as their nodes need no further expansion.
    parent_cols = [
        when(~threshold.must_hold(box_a, box_b), col(f"{endpoint}_node")).alias(
            f"{endpoint}_parent"
        )
        for endpoint in "ab"
    ]
    edge_dfs = []
    for depth in count(1):
        candidates = (
            pairs_df.where(threshold.may_hold(box_a, box_b))
            .select("a", "b", *parent_cols)
            .distinct()
        )
        candidates = materialize(candidates, "pairs", undecided=F.count("a_parent"))
        edge_dfs.append(candidates.rows.where("a_parent IS NULL").select("a", "b"))
        if not candidates.measures["undecided"]:
            return reduce(DataFrame.unionByName, edge_dfs)

        pending_df = candidates.rows.where("a_parent IS NOT NULL").join(
            edge_dfs[-1], ["a", "b"], "left_anti"
        )
        pending_nodes_df = pending_df.select(
            explode(array("a_parent", "b_parent")).alias("node")
        ).distinct()
        pending_points_df = lookup_join(
            points.rows,
            pending_nodes_df,
            ["node"],
            lookup_size=2 * candidates.measures["undecided"],
        )
        leaves, cell_points = grid.open(
            materialize(pending_points_df.select(*axes, "node").distinct(), "points"),
            depth,
            crowded,
        )
        points = MaterializedTable(
            leaves.rows.unionByName(cell_points.rows), leaves.size + cell_points.size
        )
        boxes_df = points.rows.groupBy("parent", "node").agg(*extent(axes))
        pairs_df = pending_df.join(_prefix_columns(boxes_df, "a_"), "a_parent").join(
            _prefix_columns(boxes_df, "b_"), "b_parent"
        )


def _prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.toDF(*(prefix + column for column in df.columns))
