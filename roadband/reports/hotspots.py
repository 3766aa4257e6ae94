"""Accident hotspot analysis. Each function expects ``reports`` to have valid ``latitude`` and ``longitude`` values."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)

from roadband.functions.bands import is_valid_severity
from roadband.functions.places import (
    CELL_COLUMNS,
    COORDINATE_COLUMNS,
    arc_to_chord_metres,
    grid_cell,
    has_valid_coordinates,
    position,
    explode_neighbour_cells,
)
from roadband.functions.times import MICROS_PER_SECOND, utc_date
from roadband.operators.boxes import SPATIAL_AXES
from roadband.operators.components import connected_components
from roadband.operators.kmeans import Centroid, centroid_aggregates, fit_centroids
from roadband.operators.latest import total
from roadband.operators.proximity import build_proximity_edges, aggregate_within_radius
from roadband.operators.skew import is_frequent, lookup_join
from roadband.workspace import cached, materialize, create_small_dataframe

MIN_SEVERE_LEVEL = 3


def find_top_cells(
    reports: DataFrame, top_n: int = 100, cells_per_degree: int = 64
) -> DataFrame:
    """Return each year's top grid cells by severe accident count. Accidents are deduplicated per year and cell."""
    valid_reports = reports.where(
        col("accident_id").isNotNull()
        & col("start_time").isNotNull()
        & is_valid_severity()
    )
    year = F.year(utc_date(col("start_time"))).alias("start_year")
    cell_counts = (
        valid_reports.groupBy(year, *grid_cell(cells_per_degree), "accident_id")
        .agg((F.max("severity") >= MIN_SEVERE_LEVEL).alias("severe"))
        .groupBy("start_year", *CELL_COLUMNS)
        .agg(
            count_if("severe").alias("severe_accidents"), count("*").alias("accidents")
        )
        .where("severe_accidents > 0")
    )
    # Spark applies the window limit in each task before the shuffle, so no task receives all of a year's cells.
    rank_window = Window.partitionBy("start_year").orderBy(
        desc("severe_accidents"), desc("accidents"), *CELL_COLUMNS
    )
    ranked = cell_counts.select(
        "start_year",
        row_number().over(rank_window).alias("row_no"),
        *cell_counts.columns[1:],
    )
    return ranked.where(col("row_no") <= top_n)


def find_black_spots(reports: DataFrame, support_divisor: int = 1000) -> DataFrame:
    """Return the exact coordinates that account for at least ``1 / support_divisor`` of all reports.

    A bounded-size sketch finds heavy-hitter candidates. These are counted exactly; all other coordinates share one group.
    """
    # Adding zero normalizes -0.0 to 0.0.
    coordinates = reports.select(
        *((col(name) + 0.0).alias(name) for name in COORDINATE_COLUMNS)
    )
    is_candidate = is_frequent(coordinates, COORDINATE_COLUMNS, 0.5 / support_divisor)
    counts = coordinates.groupBy(
        *(when(is_candidate, col(name)).alias(name) for name in COORDINATE_COLUMNS)
    ).count()
    candidates = counts.select(
        *COORDINATE_COLUMNS,
        col("count").alias("reports"),
        total("count").alias("located_rows"),
    )
    return candidates.where(
        col("latitude").isNotNull()
        & (col("reports") * support_divisor >= col("located_rows"))
    )


def find_dense_regions(
    reports: DataFrame,
    cells_per_degree: int = 32,
    support_divisor: int = 20_000,
    min_reports: int = 2,
) -> DataFrame:
    """Group adjacent dense cells into connected regions, each identified by its south-western cell.

    A dense cell has at least ``1 / support_divisor`` of all reports, so there are at most ``support_divisor`` dense cells.
    """
    cell_counts = reports.groupBy(*grid_cell(cells_per_degree)).agg(
        count("*").alias("reports")
    )
    cell_counts = materialize(cell_counts, "cells", reports=F.sum("reports"))
    density_threshold = max(
        min_reports, ceil((cell_counts.measures["reports"] or 0) / support_divisor)
    )
    dense_cells = cell_counts.rows.where(
        col("reports") >= density_threshold
    ).withColumn("node", concat_ws(",", *CELL_COLUMNS))

    neighbours = dense_cells.select(col("node").alias("a"), explode_neighbour_cells())
    neighbours = neighbours.select("a", concat_ws(",", "near_y", "near_x").alias("b"))
    edges = neighbours.join(dense_cells.select(col("node").alias("b")), "b")

    region_window = Window.partitionBy(coalesce("component", "node"))
    min_cell = F.min(struct(*CELL_COLUMNS)).over(region_window)
    return dense_cells.join(connected_components(edges), "node", "left").select(
        *CELL_COLUMNS,
        "reports",
        min_cell["cell_y"].alias("region_y"),
        min_cell["cell_x"].alias("region_x"),
        count("*").over(region_window).alias("region_cells"),
        F.sum("reports").over(region_window).alias("region_reports"),
    )


def cluster_zones(
    reports: DataFrame, num_clusters: int = 16, iterations: int = 10
) -> DataFrame:
    """Cluster reports into zones with k-means, seeded with the centroids of the densest one-degree cells."""
    with cached(reports.groupBy(COORDINATE_COLUMNS).count()) as weighted_points:
        seed_cells = (
            weighted_points.groupBy(*grid_cell(1))
            .agg(*centroid_aggregates())
            .orderBy(desc("rows"), *CELL_COLUMNS)
            .limit(num_clusters)
        )
        centroids = fit_centroids(
            weighted_points,
            [Centroid(*row) for row in seed_cells.drop(*CELL_COLUMNS).collect()],
            iterations,
        )
    rows = [(zone_no, *centroid) for zone_no, centroid in enumerate(centroids, 1)]
    return create_small_dataframe(
        reports.sparkSession,
        rows,
        "zone_no int, centre_lat double, centre_lng double, reports bigint",
    )


def with_nearby_accident_stats(
    df: DataFrame, reports: DataFrame, radius_metres: float = 100
) -> DataFrame:
    """Add the count, mean severity and max severity of the reports within ``radius_metres`` (great-circle) of each row."""
    severity = col("severity")
    points = reports.where(is_valid_severity()).withColumns(
        position()
        | {"past_reports": lit(1), "severity_sum": severity, "max_severity": severity}
    )
    # Materialize the positions so the join keys below are bit-identical, whichever executor computed them.
    position_columns = {
        axis: when(has_valid_coordinates(), value) for axis, value in position().items()
    }
    query_points = materialize(df.withColumns(position_columns), "places")
    aggregations = {"past_reports": F.sum, "severity_sum": F.sum, "max_severity": F.max}
    nearby_stats = aggregate_within_radius(
        query_points.rows.dropna(subset=list(SPATIAL_AXES)),
        points,
        arc_to_chord_metres(radius_metres),
        aggregations,
    )
    nearby_stats = materialize(nearby_stats, "totals")
    return lookup_join(
        query_points.rows, nearby_stats.rows, SPATIAL_AXES, "left", nearby_stats.size
    ).select(
        *df.columns,
        coalesce("past_reports", lit(0)).alias("past_reports"),
        (col("severity_sum") / col("past_reports")).alias("mean_severity"),
        "max_severity",
    )


def find_linked_groups(
    reports: DataFrame, radius_metres: float = 200, max_gap_seconds: float = 600
) -> DataFrame:
    """Group accidents into connected components by proximity in space and time. A group's ID is its minimum accident ID."""
    points = reports.dropna(subset=["accident_id", "start_time"]).withColumns(
        position()
        | {"id": col("accident_id"), "t": unix_micros("start_time").cast("double")}
    )
    edges = build_proximity_edges(
        points, arc_to_chord_metres(radius_metres), max_gap_seconds * MICROS_PER_SECOND
    )
    members = materialize(connected_components(edges), "members")
    groups = members.rows.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(
        members.rows, groups, ["component"], lookup_size=members.size // 2
    ).select(col("node").alias("accident_id"), "group_id", "group_size")
