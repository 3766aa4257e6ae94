"""Hot key detection and skew mitigation for shuffles."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

# A key is hot if it accounts for at least this fraction of the rows, so there are at most 1 / HOT_KEY_FRACTION of them.
HOT_KEY_FRACTION = 0.001

# A single task merges all per-partition summaries, so their number is capped.
MAX_SUMMARIES = 2000

# Maximum number of rows to broadcast: roughly 50 MB of ids or coordinates.
BROADCAST_ROWS = 500_000


def is_frequent(rows: DataFrame, key: Sequence[str], share: float) -> Column:
    """Return a predicate that matches every key with at least ``share`` of the rows, and at most ``1 / share`` keys.

    The keys are computed eagerly, in a single pass with a Misra-Gries summary and without shuffling the rows.
    """
    hash_expr = f"xxhash64({', '.join(f'`{column}`' for column in key)})"
    hashes_df = rows.selectExpr(f"{hash_expr} AS digest").coalesce(MAX_SUMMARIES)
    frequent_hashes = hashes_df.freqItems(["digest"], share).first()[0]
    # Build a SQL string, because thousands of literals would otherwise be sent to the JVM one call at a time.
    return expr(
        f"{hash_expr} IN ({', '.join(map(str, frequent_hashes))})"
        if frequent_hashes
        else "false"
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    lookup_size: int | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a narrow lookup table that has a small, fixed number of rows per key.

    ``lookup_size`` is a measured upper bound on the lookup's row count. A lookup known to be small is broadcast.
    Otherwise only its rows for the bounded set of hot keys are broadcast, so that hot keys avoid the shuffle, and the
    remaining rows use a regular join. That path reads both inputs more than once, so they should be materialized.
    """
    key = list(key)
    if lookup_size is not None and lookup_size <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), key, how)
    is_hot_key = is_frequent(rows, key, HOT_KEY_FRACTION)
    hot_joined_df = rows.where(is_hot_key).join(
        broadcast(lookup_df.where(is_hot_key)), key, how
    )
    return hot_joined_df.unionByName(rows.where(~is_hot_key).join(lookup_df, key, how))


def deduplicate_within_batches(
    rows: DataFrame, key: Sequence[str], keep_highest: str | None = None
) -> DataFrame:
    """Keep one row per key within each Arrow batch, without a shuffle. Duplicates across batches are not removed.

    Stateful streaming operators have no map-side combine of their own. This provides one, reducing a hot key's rows by
    a factor of about 10,000 before they reach the task that holds its state.
    """
    key = list(key)

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if keep_highest:
                batch = batch.sort_by([(keep_highest, "descending")])
            indexed_keys = pa.table(batch.select(key)).append_column(
                "_row", pa.arange(0, len(batch))
            )
            first_indices = indexed_keys.group_by(key, use_threads=False).aggregate(
                [("_row", "min")]
            )["_row_min"]
            yield pc.take(batch, first_indices.combine_chunks())

    return rows.mapInArrow(deduplicate, rows.schema)
