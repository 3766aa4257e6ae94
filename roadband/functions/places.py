"""Geospatial expressions: coordinate validation, grid cells and Cartesian conversion."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import array, col, cos, floor, inline, radians, sin, struct

from roadband.functions.numbers import is_in_range

EARTH_RADIUS_METRES = 6_371_000.0

COORDINATE_COLUMNS = ["latitude", "longitude"]
CELL_COLUMNS = ["cell_y", "cell_x"]


def has_valid_coordinates() -> Column:
    """Check whether ``latitude`` and ``longitude`` are in range. Returns false for null and NaN."""
    return is_in_range("latitude", -90, 90) & is_in_range("longitude", -180, 180)


def grid_cell(cells_per_degree: float | Column) -> list[Column]:
    """Compute the grid indices ``cell_y`` and ``cell_x`` from ``latitude`` and ``longitude``."""
    return [
        floor(col("latitude") * cells_per_degree).cast("int").alias("cell_y"),
        floor(col("longitude") * cells_per_degree).cast("int").alias("cell_x"),
    ]


def position() -> dict[str, Column]:
    """Return Earth-centred Cartesian coordinates in metres, which avoid edge cases at the poles and antimeridian."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    return {
        "x": EARTH_RADIUS_METRES * cos(latitude) * cos(longitude),
        "y": EARTH_RADIUS_METRES * cos(latitude) * sin(longitude),
        "z": EARTH_RADIUS_METRES * sin(latitude),
    }


def arc_to_chord_metres(arc_metres: float) -> float:
    """Convert a great-circle distance to the equivalent straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_METRES * math.sin(arc_metres / (2 * EARTH_RADIUS_METRES))


def explode_neighbour_cells() -> Column:
    """Explode each row into nine rows of ``near_y`` and ``near_x``: its own cell and the eight adjacent cells."""
    offsets = (-1, 0, 1)
    cells = [
        struct(
            (col("cell_y") + dy).alias("near_y"), (col("cell_x") + dx).alias("near_x")
        )
        for dy in offsets
        for dx in offsets
    ]
    return inline(array(*cells))
