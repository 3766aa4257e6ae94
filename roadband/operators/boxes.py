"""Hierarchical grid index over points, and bounding boxes for its cells.

Every point belongs to a ``node``, initially its cell in the top-level grid. Expanding the nodes moves each point down
one level: a dense node is subdivided into smaller cells, while the points of any other node become single-point leaf
nodes. Either way a node has only a few children, which limits the fan-out of joins on ``parent``.
"""

import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    struct,
    when,
)

from roadband.operators.skew import lookup_join
from roadband.workspace import MaterializedTable, materialize

SPATIAL_AXES = ("x", "y", "z")
TIME_AXIS = "t"

# A node with more distinct points than this is considered dense.
DENSE_NODE_THRESHOLD = 32

# Cells at this depth are finer than the coordinate precision, so they always expand into leaf nodes.
MAX_TREE_DEPTH = 36

# Sentinel level for a single-point leaf node. A cell's level is its depth: the number of times the grid was halved.
POINT_LEVEL = -1


@dataclass(frozen=True)
class Box:
    """An axis-aligned bounding box, with the minimum and maximum of each axis as columns."""

    spans: Mapping[str, tuple[Column, Column]]

    @classmethod
    def of_point(cls, axes: Iterable[str], prefix: str = "") -> "Box":
        return cls({axis: (col(prefix + axis),) * 2 for axis in axes})

    @classmethod
    def of_node(cls, axes: Iterable[str], prefix: str = "") -> "Box":
        """Build a box from the columns produced by :func:`extent`."""
        return cls(
            {
                axis: (col(f"{prefix}low_{axis}"), col(f"{prefix}high_{axis}"))
                for axis in axes
            }
        )

    def widened(self, margins: Mapping[str, float]) -> "Box":
        return Box(
            {
                axis: (low - margins[axis], high + margins[axis])
                for axis, (low, high) in self.spans.items()
            }
        )

    def nearest(self, other: "Box") -> dict[str, Column]:
        """Return the minimum per-axis distance between a point in this box and a point in ``other``."""
        return {
            axis: greatest(
                other.spans[axis][0] - high, low - other.spans[axis][1], lit(0.0)
            )
            for axis, (low, high) in self.spans.items()
        }

    def farthest(self, other: "Box") -> dict[str, Column]:
        """Return the maximum per-axis distance between a point in this box and a point in ``other``."""
        return {
            axis: greatest(other.spans[axis][1] - low, high - other.spans[axis][0])
            for axis, (low, high) in self.spans.items()
        }


@dataclass(frozen=True)
class ProximityThreshold:
    """The maximum Euclidean distance and, optionally, the maximum time difference between two points."""

    radius: float
    period: float | None = None

    @property
    def margins(self) -> dict[str, float]:
        return dict.fromkeys(SPATIAL_AXES, self.radius) | (
            {} if self.period is None else {TIME_AXIS: self.period}
        )

    def may_hold(self, left: Box, right: Box) -> Column:
        """Return false if no pair of points from the two boxes can be in range."""
        return self._covers(left.nearest(right))

    def must_hold(self, left: Box, right: Box) -> Column:
        """Return true if every possible pair of points is in range. Equals :meth:`may_hold` for two single points."""
        return self._covers(left.farthest(right))

    def _covers(self, distances: Mapping[str, Column]) -> Column:
        within_radius = (
            reduce(
                operator.add,
                (distances[axis] * distances[axis] for axis in SPATIAL_AXES),
            )
            <= self.radius**2
        )
        return (
            within_radius
            if self.period is None
            else within_radius & (distances[TIME_AXIS] <= self.period)
        )


@dataclass(frozen=True)
class Grid:
    """A regular grid defined by its cell size along each axis."""

    sides: Mapping[str, float]
    level: int = 0

    def scaled(self, factor: float, level: int = 0) -> "Grid":
        return Grid(
            {axis: cell_size * factor for axis, cell_size in self.sides.items()}, level
        )

    def cell(self, prefix: str = "") -> Column:
        """Return the node key of the cell that contains the row's point."""
        return _node_struct(
            self.level,
            {
                axis: floor(col(prefix + axis) / cell_size)
                for axis, cell_size in self.sides.items()
            },
        )

    def cover(self, df: DataFrame, box: Box, output_col: str) -> DataFrame:
        """Explode each row into one row per cell that its box overlaps, with the cell's node key in ``output_col``."""
        exploded_df = df
        for axis, cell_size in self.sides.items():
            min_index, max_index = (
                floor(bound / cell_size) for bound in box.spans[axis]
            )
            exploded_df = exploded_df.withColumn(
                f"index_{axis}", explode(sequence(min_index, max_index))
            )
        node = _node_struct(
            self.level, {axis: col(f"index_{axis}") for axis in self.sides}
        )
        return exploded_df.select(*df.columns, node.alias(output_col))

    def open(
        self, points: MaterializedTable, depth: int, dense_threshold: int
    ) -> tuple[MaterializedTable, MaterializedTable]:
        """Expand the nodes, moving distinct points down one level and recording their previous node as ``parent``.

        Returns the points that became leaf nodes, and those assigned to cells of this grid halved ``depth`` times.
        """
        points_df = points.rows.drop("parent")
        dense_nodes_df = (
            points_df.groupBy("node")
            .count()
            .where((col("count") > dense_threshold) & lit(depth <= MAX_TREE_DEPTH))
        )
        flagged_df = lookup_join(
            points_df, dense_nodes_df, ["node"], "left", points.size // dense_threshold
        )

        leaf_node = _node_struct(POINT_LEVEL, {axis: col(axis) for axis in self.sides})
        child_node = when(col("count").isNull(), leaf_node).otherwise(
            self.scaled(0.5**depth, depth).cell()
        )
        is_leaf = col("node.level") == POINT_LEVEL
        expanded = flagged_df.withColumns(
            {"parent": col("node"), "node": child_node}
        ).drop("count")
        expanded = materialize(expanded, "points", singles=count_if(is_leaf))

        leaf_count = expanded.measures["singles"]
        return MaterializedTable(
            expanded.rows.where(is_leaf), leaf_count
        ), MaterializedTable(expanded.rows.where(~is_leaf), expanded.size - leaf_count)


def extent(axes: Iterable[str]) -> list[Column]:
    """Return the aggregate expressions that compute the bounding box of a group of points."""
    return [
        agg_func(axis).alias(f"{bound}_{axis}")
        for axis in axes
        for bound, agg_func in (("low", F.min), ("high", F.max))
    ]


def _node_struct(level: int, indexes: Mapping[str, Column]) -> Column:
    return struct(
        lit(level).alias("level"),
        *(index.cast("double").alias(axis) for axis, index in indexes.items()),
    )
