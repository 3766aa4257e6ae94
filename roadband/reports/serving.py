"""Serving queries for API clients and the dashboard. Most take the current rows of a predictions table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    md5,
    row_number,
    struct,
    to_json,
    when,
)

from roadband.functions.times import iso_text
from roadband.operators.latest import top_n_rows, share_of_total
from roadband.sources.predictions import (
    REPORT_COLUMNS,
    band_keyed,
    id_keyed,
    newest_first_order,
)

SUMMARY_ROWS = 50
DETAIL_ROWS = 100
PREVIEW_ROWS = 5

DETAIL_COLUMNS = ["accident_id", "predicted_risk", "risk_value", *REPORT_COLUMNS]

PANEL_SCHEMA = (
    "panel string, row_no int, predicted_risk string, latitude double, longitude double, accident_time timestamp, "
    "actual_severity int, row_count bigint, share double"
)


def get_latest_rows(predictions: DataFrame, count: int) -> DataFrame:
    """Return the most recently written rows, newest first."""
    return top_n_rows(predictions, count, newest_first_order(predictions))


def get_latest_summary(
    predictions_by_band: DataFrame, count: int = SUMMARY_ROWS
) -> DataFrame:
    formatted_time = iso_text(col("accident_time")).alias("accident_time_text")
    return get_latest_rows(predictions_by_band, count).select(
        "row_no",
        "predicted_risk",
        "accident_uuid",
        formatted_time,
        "latitude",
        "longitude",
        "actual_severity",
    )


def get_latest_details(
    predictions_by_id: DataFrame, count: int = DETAIL_ROWS
) -> DataFrame:
    return get_latest_rows(predictions_by_id, count).select("row_no", *DETAIL_COLUMNS)


def get_first_rows_by_key(
    predictions_by_band: DataFrame, count: int = SUMMARY_ROWS
) -> DataFrame:
    """Return the first rows in key order, which is not chronological."""
    return top_n_rows(
        predictions_by_band, count, "predicted_risk", "accident_uuid"
    ).select(
        "row_no",
        "predicted_risk",
        "accident_uuid",
        "accident_time",
        "latitude",
        "longitude",
        "actual_severity",
    )


def get_page_after(
    predictions_by_id: DataFrame, cursor: str = "", count: int = DETAIL_ROWS
) -> DataFrame:
    """Return the next page, ordered by the ID's MD5. Use each page's last ``key_hash`` as the cursor to read every accident once."""
    remaining_rows = predictions_by_id.withColumn("key_hash", md5("accident_id")).where(
        col("key_hash") > cursor
    )
    return top_n_rows(remaining_rows, count, "key_hash", "accident_id").select(
        "row_no", "key_hash", *DETAIL_COLUMNS
    )


def get_page_from_writes(
    writes: DataFrame, cursor: str = "", count: int = DETAIL_ROWS
) -> DataFrame:
    """Compute :func:`get_page_after` from the write log, aggregating only the writes for IDs on the page."""
    hashed_ids = (
        writes.select("accident_id")
        .distinct()
        .withColumn("key_hash", md5("accident_id"))
    )
    page_ids = (
        hashed_ids.where(col("key_hash") > cursor)
        .orderBy("key_hash", "accident_id")
        .limit(count)
    )
    return get_page_after(
        id_keyed(writes.join(broadcast(page_ids), "accident_id", "left_semi")),
        cursor,
        count,
    )


def band_counts(predictions: DataFrame, count_column: str = "row_count") -> DataFrame:
    """Return the row count and share of the total for each band present in the data."""
    return (
        predictions.groupBy("predicted_risk")
        .agg(F.count("*").alias(count_column))
        .withColumn("share", share_of_total(count_column))
    )


def band_counts_json(predictions: DataFrame) -> DataFrame:
    """Return a single row with a JSON object of row counts by band and the total row count."""
    map_entries = array_sort(collect_list(struct("predicted_risk", "count")))
    return (
        predictions.groupBy("predicted_risk")
        .count()
        .agg(
            to_json(map_from_entries(map_entries)).alias("stats_json"),
            coalesce(F.sum("count"), lit(0)).alias("total_rows"),
        )
    )


def dashboard(predictions_by_band: DataFrame) -> DataFrame:
    """Return the ``map``, ``preview`` and ``shares`` panels in one DataFrame.

    The input DataFrame refers to a fixed set of files, so all three panels read the same snapshot of the table.
    """
    return panels(predictions_by_band, band_counts(predictions_by_band))


def build_dashboard_from_writes(writes: DataFrame) -> DataFrame:
    """Compute :func:`dashboard` from the write log, using the latest writes for points and only the key columns for shares."""
    distinct_keys = writes.select("predicted_risk", "accident_id").distinct()
    return panels(band_keyed(writes, latest=SUMMARY_ROWS), band_counts(distinct_keys))


def panels(recent_predictions: DataFrame, counts_by_band: DataFrame) -> DataFrame:
    """Build the dashboard panels from band-keyed rows, which must include the latest ones, and each band's ``row_count``."""
    panel_names = when(
        col("row_no") <= PREVIEW_ROWS, lit(["map", "preview"])
    ).otherwise(lit(["map"]))
    points = (
        get_latest_rows(recent_predictions, SUMMARY_ROWS)
        .withColumn("panel", explode(panel_names))
        .select(
            "panel",
            "row_no",
            "predicted_risk",
            *(
                when(col("panel") == "map", col(name)).alias(name)
                for name in ("latitude", "longitude")
            ),
            "accident_time",
            "actual_severity",
        )
    )
    row_no = row_number().over(Window.orderBy("predicted_risk"))
    shares = counts_by_band.withColumns(
        {"share": share_of_total("row_count"), "panel": lit("shares"), "row_no": row_no}
    )
    return points.unionByName(shares, allowMissingColumns=True)
