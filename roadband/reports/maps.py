"""Map layers built from all predictions rather than only the latest rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from roadband.functions.bands import HIGH
from roadband.functions.places import (
    CELL_COLUMNS,
    COORDINATE_COLUMNS,
    grid_cell,
    has_valid_coordinates,
    explode_neighbour_cells,
)
from roadband.model.bundle import SeverityModel
from roadband.model.scoring import predict, probabilities
from roadband.session import get_task_slots


def aggregate_cells_by_zoom(
    predictions: DataFrame, zoom_levels: Sequence[int] = (1, 8, 64)
) -> DataFrame:
    """Return the count, centroid and most frequent band per grid cell at each zoom level (cells per degree)."""
    band_stats = (
        predictions.where(has_valid_coordinates())
        .withColumn("cells_per_degree", explode(lit(list(zoom_levels))))
        .groupBy(
            "cells_per_degree", *grid_cell(col("cells_per_degree")), "predicted_risk"
        )
        .agg(
            F.count("*").alias("count"),
            F.sum("latitude").alias("lat_sum"),
            F.sum("longitude").alias("lng_sum"),
        )
    )
    count = col("count")
    return band_stats.groupBy("cells_per_degree", *CELL_COLUMNS).agg(
        F.sum(count).alias("accidents"),
        F.sum(when(col("predicted_risk") == HIGH, count).otherwise(0)).alias(
            "high_accidents"
        ),
        (F.sum("lat_sum") / F.sum(count)).alias("centre_lat"),
        (F.sum("lng_sum") / F.sum(count)).alias("centre_lng"),
        min_by("predicted_risk", struct(-count, "predicted_risk")).alias("main_risk"),
    )


def stratified_point_sample(
    predictions_by_band: DataFrame, rows_per_stratum: int = 5, cell_degrees: int = 4
) -> DataFrame:
    """Sample rows per band and grid cell, with weights that sum to the number of rows with valid coordinates.

    Taking the lowest UUIDs gives a uniform sample that is stable across refreshes. Spark applies the window limit
    in each task before the shuffle, so no task receives all rows of a large stratum.
    """
    stratum_columns = ["predicted_risk", *CELL_COLUMNS]
    points = predictions_by_band.where(has_valid_coordinates()).select(
        "*", *grid_cell(1 / cell_degrees)
    )
    sample_rank = row_number().over(
        Window.partitionBy(stratum_columns).orderBy("accident_uuid")
    )
    sampled = points.withColumn("draw_no", sample_rank).where(
        col("draw_no") <= rows_per_stratum
    )
    return sampled.join(
        points.groupBy(stratum_columns).count(), stratum_columns
    ).select(
        "accident_uuid",
        *stratum_columns,
        *COORDINATE_COLUMNS,
        "accident_time",
        "actual_severity",
        (col("count") / least("count", lit(rows_per_stratum))).alias("weight"),
    )


def risk_surface(
    reports: DataFrame, model: SeverityModel, cells_per_degree: int = 32
) -> DataFrame:
    """Predict the risk at the centre of each grid cell that contains an accident or is adjacent to one that does."""
    cell_counts = reports.groupBy(*grid_cell(cells_per_degree)).count()
    is_same_cell = (col("near_y") == col("cell_y")) & (col("near_x") == col("cell_x"))
    cells = (
        cell_counts.select("*", explode_neighbour_cells())
        .groupBy("near_y", "near_x")
        .agg(F.sum(when(is_same_cell, col("count")).otherwise(0)).alias("past_reports"))
        .toDF(*CELL_COLUMNS, "past_reports")
    )
    # Cells are small but expensive to score, so AQE's size-based partition coalescing would leave too few tasks.
    cells = cells.repartition(get_task_slots(reports.sparkSession))
    centres = cells.withColumns(
        {
            name: (col(cell_column) + 0.5) / cells_per_degree
            for name, cell_column in zip(COORDINATE_COLUMNS, CELL_COLUMNS)
        }
    )
    return predict(centres, probabilities(model)).select(
        *CELL_COLUMNS, "past_reports", "risk_value", "predicted_risk"
    )
