"""Running totals, previous values and row numbers over groups that are too large for one task."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import accumulate
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    when,
)

from roadband.operators.skew import MAX_SUMMARIES, is_frequent
from roadband.session import get_task_slots
from roadband.workspace import cached

BLOCKS_PER_SLOT = 4
MIN_BLOCKS, MAX_BLOCKS = 32, 10_000

# Sentinel block id for keys that are not split.
UNSPLIT_BLOCK = -1

# monotonically_increasing_id() stores the row offset in this many lower bits and the partition id in the upper bits.
ROW_BITS = 33


def with_range_blocks(
    df: DataFrame,
    order_col: str,
    key_cols: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a ``block`` column that buckets a numeric column into consecutive ranges with roughly equal row counts.

    With ``key_cols``, only keys with more rows than a block are split, which minimizes the carry-over in a later
    :func:`prefix_scan`. Boundaries and hot keys are computed eagerly, from ``like`` if given; pass it when it is cheaper
    to read than ``df``. They only affect the scan's load balance, never its result.
    """
    reference_df = df if like is None else like
    num_blocks = min(
        max(BLOCKS_PER_SLOT * get_task_slots(df.sparkSession), MIN_BLOCKS), MAX_BLOCKS
    )
    probabilities = [index / num_blocks for index in range(1, num_blocks)]
    boundaries = (
        reference_df.select(order_col)
        .coalesce(MAX_SUMMARIES)
        .approxQuantile(order_col, probabilities, 0.5 / num_blocks)
    )
    # Bucketizer requires at least two buckets, so always include a split at 0.0.
    bucketizer = Bucketizer(
        splits=sorted({-inf, 0.0, *boundaries, inf}),
        inputCol=order_col,
        outputCol="block",
    )
    block = col("block").cast("int")
    if key_cols:
        block = when(
            is_frequent(reference_df, key_cols, 1 / num_blocks), block
        ).otherwise(UNSPLIT_BLOCK)
    return bucketizer.transform(df).withColumn("block", block)


def prefix_scan(
    df: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute running totals and previous values per key, ordered by ``block`` and then ``order_col``.

    Each entry of ``totals`` becomes a running sum that includes the current row. Each entry of ``previous`` becomes
    the last non-null value before the current row. The ordering must have no ties, and keys must not be null.

    A window partitioned by key alone would send a hot key to a single task. Here the windows are partitioned by key
    and block, and the carry-over from earlier blocks comes from a summary with one row per key and block.
    """
    totals, previous = totals or {}, previous or {}
    partition_cols = [*key_cols, "block"]

    split_df = df.where(col("block") != UNSPLIT_BLOCK)
    summary_df = split_df.groupBy(*partition_cols).agg(
        *(F.sum(value).alias(name) for name, value in totals.items()),
        *(
            max_by(value, when(value.isNotNull(), col(order_col))).alias(name)
            for name, value in previous.items()
        ),
    )
    key_window = Window.partitionBy(*key_cols).orderBy("block")
    preceding_blocks = key_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_df = summary_df.select(
        *partition_cols,
        (row_number().over(key_window) > 1).alias("continues"),
        *(
            F.sum(name).over(preceding_blocks).alias(f"carried_{name}")
            for name in totals
        ),
        *(
            last(name, ignorenulls=True).over(preceding_blocks).alias(f"carried_{name}")
            for name in previous
        ),
    )

    block_window = Window.partitionBy(*partition_cols).orderBy(order_col)
    running_window, preceding_rows = (
        block_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    output_cols = {
        name: F.sum(value).over(running_window) + coalesce(f"carried_{name}", lit(0))
        for name, value in totals.items()
    } | {
        name: coalesce(
            last(value, ignorenulls=True).over(preceding_rows), f"carried_{name}"
        )
        for name, value in previous.items()
    }
    joined_df = df.join(carry_df.where("continues"), partition_cols, "left")
    return joined_df.select(
        *df.columns, *(value.alias(name) for name, value in output_cols.items())
    )


@contextmanager
def numbered(df: DataFrame, output_col: str, first: int = 1) -> Iterator[DataFrame]:
    """Yield ``df`` with consecutive row numbers in its current order, without shuffling the rows.

    Write the result inside the ``with`` block. The input must be read directly from files or sorted without ties, so
    that a recomputed partition gets the same numbers. One row count per partition is collected to the driver.
    """
    partition_id = shiftright(output_col, ROW_BITS).cast("int")
    with cached(df.withColumn(output_col, monotonically_increasing_id())) as indexed_df:
        partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
        offsets = accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0))
            ),
            initial=first,
        )
        partition_offset = from_json(lit(str(list(offsets))), "array<bigint>")[
            partition_id
        ]
        yield indexed_df.withColumn(
            output_col, partition_offset + col(output_col) % (1 << ROW_BITS)
        )
