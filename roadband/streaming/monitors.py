"""Streaming metrics by hour, day or grid cell, updated after every batch with no cutoff for late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    min_by,
    unix_micros,
    when,
    window,
)

from roadband.functions.bands import HIGH
from roadband.functions.numbers import is_finite
from roadband.functions.places import grid_cell, has_valid_coordinates
from roadband.functions.times import MICROS_PER_SECOND, hour_start, utc_date
from roadband.model import metrics
from roadband.model.bundle import load_current
from roadband.model.scoring import probabilities
from roadband.sources.folders import SnapshotOutput
from roadband.sources.history import is_valid_example
from roadband.sources.keyed_table import KeyedTable, TableLayout
from roadband.sources.messages import decode, is_storable
from roadband.streaming.job import StreamJob
from roadband.streaming.state import (
    SINGLE_WRITER_ID,
    count_distinct_accidents,
    aggregate_first_seen_keys,
)

LATE_THRESHOLD_SECONDS = 24 * 3600


class Monitor(StreamJob):
    """Base class for jobs that upsert each batch's updated aggregates into the ``figures`` table."""

    output_mode = "update"
    schema: str
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        layout = TableLayout(
            "by_" + "_".join(self.key),
            f"{self.schema}, as_of bigint",
            self.key,
            position="as_of",
        )
        self.figures = KeyedTable(spark, f"{folder}/figures", layout).create()
        self.tables = [self.figures]

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        self.figures.upsert(
            batch_df.withColumn("as_of", lit(batch_no).cast("bigint")),
            SINGLE_WRITER_ID,
            batch_no,
        )

    def read(self) -> DataFrame:
        return self.figures.read().drop("as_of", "turn", "writer")


class HourlyBandCounts(Monitor):
    """Counts distinct accidents in the stream of writes by hour of occurrence and risk band."""

    schema = "hour_start timestamp, predicted_risk string, accidents bigint, max_severity int"
    key = ("hour_start", "predicted_risk")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        hourly_df = stream_df.where("accident_time IS NOT NULL").select(
            hour_start(col("accident_time")).alias("hour_start"),
            "predicted_risk",
            "accident_id",
            "actual_severity",
        )
        return count_distinct_accidents(
            hourly_df, self.key, F.max("actual_severity").alias("max_severity")
        )


class HighRiskAlerts(Monitor):
    """Flags sliding windows and grid cells with at least ``min_accidents`` HIGH accidents in the stream of writes."""

    schema = "window_start timestamp, cell_y int, cell_x int, accidents bigint, first_time timestamp, last_time timestamp"
    key = ("window_start", "cell_y", "cell_x")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_accidents: int = 2,
        cells_per_degree: int = 4,
        window_duration: str = "60 minutes",
        slide_duration: str = "15 minutes",
    ) -> None:
        super().__init__(spark, folder)
        self.min_accidents = min_accidents
        self.cell = grid_cell(cells_per_degree)
        self.window = window("accident_time", window_duration, slide_duration)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        high_risk_df = stream_df.where(
            (col("predicted_risk") == HIGH) & has_valid_coordinates()
        ).select(
            self.window["start"].alias("window_start"),
            *self.cell,
            "accident_id",
            "accident_time",
        )
        agg_exprs = F.min("accident_time").alias("first_time"), F.max(
            "accident_time"
        ).alias("last_time")
        return count_distinct_accidents(high_risk_df, self.key, *agg_exprs).where(
            col("accidents") >= self.min_accidents
        )


class LogHealth(Monitor):
    """Tracks message volume, rejects, unscorable coordinates and reporting lag by hour of arrival."""

    schema = (
        "hour_start timestamp, messages bigint, rejected bigint, unscorable bigint, late bigint, "
        "future_dated bigint, max_lag_seconds double"
    )
    key = ("hour_start",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        lag_micros = when(
            is_storable(), unix_micros("received_at") - unix_micros("accident_time")
        )
        is_scorable = is_finite(col("latitude")) & is_finite(col("longitude"))
        return (
            decode(stream_df)
            .withColumn("lag", lag_micros)
            .groupBy(hour_start(col("received_at")).alias("hour_start"))
            .agg(
                count("*").alias("messages"),
                count_if(~is_storable()).alias("rejected"),
                count_if(is_storable() & ~is_scorable).alias("unscorable"),
                count_if(col("lag") > LATE_THRESHOLD_SECONDS * MICROS_PER_SECOND).alias(
                    "late"
                ),
                count_if(col("lag") < 0).alias("future_dated"),
                (F.max("lag") / MICROS_PER_SECOND).alias("max_lag_seconds"),
            )
        )


class ModelAccuracy(StreamJob):
    """Tracks model loss and accuracy by day of arrival, using only the first valid message for each accident.

    The stream must be ordered by ``seq``. A full snapshot of all days is published after every batch.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, model_path: str) -> None:
        super().__init__(spark, folder)
        self.model = load_current(spark, model_path)
        schema = "received_day date, accidents bigint, loss double, accuracy double, loss_sum double, hits bigint"
        self.figures = SnapshotOutput(spark, f"{folder}/figures", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        agg_exprs = (
            min_by(name, "seq").alias(name)
            for name in ("received_at", "latitude", "longitude", "severity")
        )
        return aggregate_first_seen_keys(
            decode(stream_df).where(is_valid_example()), ["accident_id"], *agg_exprs
        )

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        batch_metrics_df = batch_df.withColumn(
            "probabilities", probabilities(self.model)
        ).select(
            utc_date(col("received_at")).alias("received_day"),
            lit(1).alias("accidents"),
            metrics.row_log_loss().alias("loss_sum"),
            metrics.row_accuracy().alias("hits"),
        )
        daily_totals_df = (
            batch_metrics_df.unionByName(
                self.figures.read_last(before=batch_no).select(batch_metrics_df.columns)
            )
            .groupBy("received_day")
            .agg(
                *(F.sum(name).alias(name) for name in ("accidents", "loss_sum", "hits"))
            )
        )
        mean_cols = {
            "loss": col("loss_sum") / col("accidents"),
            "accuracy": col("hits") / col("accidents"),
        }
        self.figures.write(daily_totals_df.withColumns(mean_cols), batch_no)

    def read(self) -> DataFrame:
        return self.figures.read_last().drop("loss_sum", "hits")
