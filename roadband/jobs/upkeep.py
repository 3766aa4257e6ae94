"""Score a long message log with periodic compaction, checking each compaction against the table's data files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from roadband.jobs.tables import compact
from roadband.sources.keyed_table import KeyedTable
from roadband.streaming.replay import Replay
from roadband.streaming.tallies import BandCountScorer
from roadband.workspace import escape_glob_path, create_small_dataframe

COMPACTION_REPORT_SCHEMA = (
    "compaction_no int, predicted_risk string, writes bigint, stored_rows bigint, oldest_seq bigint, "
    "newest_seq bigint, rows_in_files bigint"
)


def score_and_compact(replay: Replay, scorer: BandCountScorer, every: int) -> DataFrame:
    """Score messages, compacting the scorer's table at intervals of ``every`` messages and after the last one.

    Returns one row per compaction and band. ``stored_rows`` counts the rows visible to readers just before the
    compaction. ``rows_in_files`` counts the physical rows left afterwards in all files under the table directory,
    including superseded rows.
    """
    table, report_rows = scorer.tables[0], []
    for compaction_no, _ in enumerate(range(0, replay.rows, every), 1):
        grouped_by_band = replay.through(scorer, stop_after=every).groupBy(
            "predicted_risk"
        )
        band_stats = grouped_by_band.agg(
            count("*"), F.min("write_seq"), F.max("write_seq")
        ).collect()
        compact(scorer.spark, table.location.path)
        write_counts, physical_counts = dict(
            scorer.messages_per_band().collect()
        ), _count_physical_rows_by_band(table)
        report_rows += [
            (compaction_no, band, write_counts[band], *stats, physical_counts[band])
            for band, *stats in band_stats
        ]
    return create_small_dataframe(scorer.spark, report_rows, COMPACTION_REPORT_SCHEMA)


def _count_physical_rows_by_band(table: KeyedTable) -> dict[str, int]:
    reader = table.spark.read.schema(table.layout.schema).option(
        "recursiveFileLookup", True
    )
    return dict(
        reader.parquet(escape_glob_path(table.location.path))
        .groupBy("predicted_risk")
        .count()
        .collect()
    )
