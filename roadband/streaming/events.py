"""Streaming jobs that emit only new or changed records. Both require ordered input."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    isnull,
    lag,
    lead,
    lit,
    min_by,
    struct,
)
from pyspark.sql.types import StructType

from roadband.functions.bands import BANDS_ASCENDING
from roadband.operators.latest import latest_per_key
from roadband.operators.ordered import with_range_blocks
from roadband.sources.folders import BatchOutput
from roadband.sources.messages import filter_storable
from roadband.streaming.job import StreamJob
from roadband.streaming.state import LatestBandState, aggregate_first_seen_keys
from roadband.workspace import cached


class EventStream(StreamJob):
    """Base class for jobs that append each micro-batch to ``events``."""

    schema: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.events = BatchOutput(spark, f"{folder}/events", self.schema)

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        self.events.write(batch_df, batch_no, even_if_empty=False)

    def read(self) -> DataFrame:
        return self.events.read().drop("batch_no")


class FirstDeliveries(EventStream):
    """Deduplicates messages by accident ID, coordinates and severity, keeping the first delivery of each."""

    output_mode = "update"
    schema = "seq bigint, received_at timestamp, accident_id string, latitude double, longitude double, severity int"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        dedup_keys = ["accident_id", "latitude", "longitude", "severity"]
        agg_exprs = F.min("seq").alias("seq"), min_by("received_at", "seq").alias(
            "received_at"
        )
        return aggregate_first_seen_keys(
            filter_storable(stream_df), dedup_keys, *agg_exprs
        )


class BandEscalations(EventStream):
    """Emits writes with a higher risk band than the accident's previous write. ``ERROR`` writes are ignored.

    Most writes are compared with their predecessor within the same range block. Only an accident's first and last
    write per block are windowed together with its latest write from earlier batches, which avoids skew on hot keys.
    """

    schema = (
        "write_seq bigint, accident_id string, from_risk string, to_risk string, previous_seq bigint, "
        "event_time timestamp"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.bands = LatestBandState(spark, f"{folder}/bands")
        self.tables = [self.bands]

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.where(col("predicted_risk").isin(*BANDS_ASCENDING))
        return valid_df.selectExpr(
            "accident_id", "write_seq AS seq", "predicted_risk AS band", "event_time"
        )

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        block_window = Window.partitionBy("accident_id", "block").orderBy("seq")
        accident_window = Window.partitionBy("accident_id").orderBy("seq")
        write_struct = struct("seq", "band")
        window_cols = {
            "previous": lag(write_struct).over(block_window),
            "is_last": lead("seq").over(block_window).isNull(),
        }
        with cached(
            with_range_blocks(batch_df.distinct(), "seq", like=batch_df).withColumns(
                window_cols
            )
        ) as lagged_df:
            boundary_df = lagged_df.withColumn("is_first", isnull("previous")).where(
                "is_first OR is_last"
            )
            latest_df = latest_per_key(
                boundary_df.select(LatestBandState.LAYOUT.columns),
                ["accident_id"],
                "seq",
            )
            with_state_df = boundary_df.unionByName(
                self.bands.lookup(latest_df), allowMissingColumns=True
            )
            block_starts_df = with_state_df.withColumn(
                "previous", lag(write_struct).over(accident_window)
            ).where("is_first")
            escalations_df = lagged_df.unionByName(
                block_starts_df.select(lagged_df.columns)
            ).where(_band_rank("band") > _band_rank("previous.band"))
            events_df = escalations_df.select(
                "seq",
                "accident_id",
                "previous.band",
                "band",
                "previous.seq",
                "event_time",
            )
            super().write_batch(
                events_df.toDF(*StructType.fromDDL(self.schema).names), batch_no
            )
            self.bands.remember(latest_df, batch_no)


def _band_rank(band_col: str) -> Column:
    return array_position(lit(list(BANDS_ASCENDING)), col(band_col))
