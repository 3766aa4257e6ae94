"""Last-write-wins deduplication, top-N rows, and totals and shares over small aggregated tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    row_number,
    try_divide,
)

from roadband.operators.skew import MAX_SUMMARIES

# The label that reports show for a rolled-up dimension in their total rows.
ALL = "ALL"

TAIL_ROWS_PER_KEY = 20


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_expr: str
) -> DataFrame:
    """Return the row with the highest SQL ``version_expr`` for each key. Tied rows are assumed to be duplicates.

    This uses an aggregation rather than a window: partial aggregation reduces a hot key to one row per task before the
    shuffle, and columns that are unused downstream are pruned.
    """
    latest_aggs = (
        expr(f"max_by(`{name}`, {version_expr}) AS `{name}`")
        for name in df.columns
        if name not in key_cols
    )
    return df.groupBy(*key_cols).agg(*latest_aggs)


def read_log_tail(
    log_df: DataFrame, key_cols: Sequence[str], version_col: str, num_keys: int
) -> DataFrame:
    """Return a tail of the log that contains the latest rows of its ``num_keys`` most recently written keys.

    Eagerly scans the key and version columns once to inspect the newest rows. If those contain enough distinct keys,
    the result is a filter that Parquet can use for file skipping, and older rows are never shuffled. If a few hot keys
    dominate them, the whole log is returned.
    """
    projected_df = log_df.select(version_col, *key_cols).coalesce(MAX_SUMMARIES)
    tail_df = projected_df.orderBy(desc(version_col)).limit(
        TAIL_ROWS_PER_KEY * num_keys
    )
    min_version, distinct_key_count = tail_df.agg(
        F.min(version_col), count_distinct(*key_cols)
    ).first()
    return (
        log_df.where(col(version_col) >= min_version)
        if distinct_key_count >= num_keys
        else log_df
    )


def top_n_rows(df: DataFrame, n: int, *order_by: str | Column) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``row_no``. Each task keeps only its own top ``n``, avoiding a full sort."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*")
    )


def total(count_col: str | Column, *partition_by: str) -> Column:
    """Sum a count column over a window, optionally per group. Intended for small, already aggregated tables."""
    return F.sum(count_col).over(Window.partitionBy(*partition_by))


def share_of_total(count_col: str, *partition_by: str) -> Column:
    """Divide a count column by its :func:`total`, returning null if the total is zero."""
    return try_divide(count_col, total(count_col, *partition_by))
