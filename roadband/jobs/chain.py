"""End-to-end pipeline from incoming CSV files to prediction counts per risk band."""

from pyspark.sql import DataFrame, SparkSession

from roadband.reports.serving import band_counts
from roadband.sources.csv_files import open_deliveries
from roadband.sources.keyed_table import KeyedTable
from roadband.sources.logs import ParquetLog
from roadband.sources.predictions import BAND_KEYED_LAYOUT
from roadband.streaming.job import get_backfill_batch_limit
from roadband.streaming.publisher import FilePublisher
from roadband.streaming.tallies import BandCountScorer

FILES_PER_BATCH = 10_000


def run_band_count_pipeline(
    spark: SparkSession, source: str, model_path: str, work_dir: str
) -> DataFrame:
    """Publish the files at ``source``, score the messages into a band-keyed table, and return counts per band.

    Both stages store their checkpoints and rejected records under ``work_dir``. Rerunning with the same directory
    resumes from the checkpoints and processes only new files.
    """
    deliveries = open_deliveries(spark, source)
    table = KeyedTable(spark, f"{work_dir}/predictions", BAND_KEYED_LAYOUT)
    scorer = BandCountScorer(spark, f"{work_dir}/scorer", model_path, table)
    message_log = ParquetLog(spark, f"{work_dir}/messages").create()

    FilePublisher(spark, f"{work_dir}/publisher", message_log).catch_up(
        deliveries, FILES_PER_BATCH
    )
    scorer.catch_up(message_log, get_backfill_batch_limit(spark))
    return scorer.messages_per_band().join(
        band_counts(table.read(), "stored_rows"), "predicted_risk"
    )
