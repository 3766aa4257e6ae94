"""Split a corpus into contiguous shards of nearly equal byte size, using only DataFrame functions.

1. Range-partition the document sort keys and sizes (without the text) and compute per-partition totals.
2. Take a running sum over those few totals to get each partition's byte and row offsets.
3. Shuffle each document to its partition, where a local running sum completes its global prefix sum.
4. Split the corpus at evenly spaced byte offsets and assign each document to the shard containing its middle byte.

Text is shuffled once, by partition rather than by shard, so even a few huge shards are written by many tasks.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from roadband.llm.frames import column, settle
from roadband.operators.skew import lookup_join
from roadband.session import get_task_slots
from roadband.workspace import MaterializedTable

# Capped because the totals (one row per partition) are summed in a single task and then broadcast.
MAX_PARTITIONS = 1 << 17

GROUP_SHARE = 0.05

ADDED_COLUMNS = ("size", "shard", "slot")


def assign_shards(
    docs: DataFrame,
    shards: int,
    order_columns: Sequence[str] = ("doc_id",),
    group_copies: bool = False,
    text_column: str = "text",
    partition_bytes: int = 64 << 20,
) -> DataFrame:
    """Add each document's ``size``, zero-based ``shard`` and ``slot`` (its zero-based row number within the shard).

    The size is the text's UTF-8 byte length plus one for a separator, so null or empty text has size 1. Shards and
    slots are ordered by ``order_columns``, with nulls last and ties broken by text hash. Duplicate rows are all counted
    and each gets its own slot. Documents are never split, so a shard deviates from its target size by at most the
    largest document, and shards that fall entirely within a very large document are empty. Empty input gives empty
    output.

    With ``group_copies``, rows are sorted by hash first, which randomizes the order and makes duplicate texts adjacent.
    Each duplicate group is then assigned as one document, so no text leaks between a held-out shard and the others.
    Balance takes priority: a group is still split if it exceeds both the largest document and ``GROUP_SHARE`` of a
    shard.

    Existing columns with the same names as the added ones are replaced. ``partition_bytes`` is the approximate amount
    of data sorted per task; it never affects the result.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    key = _sort_key(
        order_columns, column(text_column).cast("string"), group_copies
    ).alias("key")
    keys = settle(
        docs.select(key),
        "shard-keys",
        total=F.sum("key.size"),
        longest=F.max("key.size"),
    )
    total, max_size = (keys.measures[name] or 1 for name in ("total", "longest"))
    num_partitions = min(
        max(get_task_slots(docs.sparkSession), ceil(total / partition_bytes)),
        MAX_PARTITIONS,
    )
    partitions = _compute_partition_offsets(keys.rows, num_partitions)

    def shard_id(offset: str, size: str) -> Column:
        """Return the shard containing the midpoint, doubled to stay integral. The decimal cast prevents overflow."""
        return expr(
            f"CAST(2 * {offset} + {size} AS DECIMAL(20)) * {shards} DIV {2 * total}"
        ).cast("int")

    doc_shard = shard_id("offset", "key.size")
    sums_df = settle(_with_prefix_sums(keys.rows, partitions), "sums").rows
    groups = sums_df.where(lit(group_copies)).groupBy("key.hash")
    limit = max(max_size, GROUP_SHARE * total / shards)
    colocate = (F.min(doc_shard) < F.max(doc_shard)) & (F.sum("key.size") <= limit)
    overrides = groups.agg(
        when(colocate, shard_id("min(offset)", "sum(key.size)")).alias("group_shard")
    ).dropna()
    overrides = settle(overrides, "groups-at-cuts")

    def with_shard(df: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            df.select("*", "key.hash"), overrides.rows, ["hash"], "left", overrides.size
        )
        return joined_df.withColumn("shard", coalesce("group_shard", doc_shard))

    shard_starts = settle(
        with_shard(sums_df).groupBy("shard").agg(F.min("rank").alias("first_rank")),
        "shard-starts",
    )
    payload = struct(
        *(column(name) for name in docs.columns if name.lower() not in ADDED_COLUMNS)
    )
    sharded_df = with_shard(
        _with_prefix_sums(docs.select(key, payload.alias("row")), partitions)
    )
    ranked_df = lookup_join(
        sharded_df, shard_starts.rows, ["shard"], "left", shard_starts.size
    )
    return ranked_df.select(
        "row.*", "key.size", "shard", (col("rank") - col("first_rank")).alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new directory, partitioned as ``shard=N``, and read it back.

    A shard has one file per Spark partition it spans, and each file contains a contiguous, sorted range of slots.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def build_shard_manifest(sharded_df: DataFrame, text_column: str = "text") -> DataFrame:
    """Return the ``rows``, ``bytes`` and ``checksum`` of each non-empty shard, as a manifest to ship with the files.

    The checksum is a sum of (slot, text) hashes. It is sensitive to document order and distinguishes null from empty
    text, but does not depend on how a shard is split into files. Only one row per task and shard is shuffled.
    """
    text = column(text_column).cast("string")
    checksum = xxhash64("slot", text.isNull(), text).cast("decimal(28)")
    return sharded_df.groupBy("shard").agg(
        count("*").alias("rows"),
        F.sum(_document_size(text)).alias("bytes"),
        F.sum(checksum).alias("checksum"),
    )


def find_corrupt_shards(
    shards: DataFrame, manifest: DataFrame, text_column: str = "text"
) -> DataFrame:
    """Return the shards that do not match the manifest, each with its ``problem``: missing, unlisted or changed."""
    expected_df, actual_df = (
        summary.select("shard", struct("rows", "bytes", "checksum").alias(name))
        for name, summary in (
            ("listed", manifest),
            ("found", build_shard_manifest(shards, text_column)),
        )
    )
    problem = (
        when(isnull("found"), "missing")
        .when(isnull("listed"), "unlisted")
        .otherwise("changed")
    )
    mismatched_df = expected_df.join(actual_df, "shard", "full").where(
        "NOT listed <=> found"
    )
    return mismatched_df.select("shard", problem.alias("problem"), "listed", "found")


def _document_size(text: Column) -> Column:
    return coalesce(octet_length(text), lit(0)).cast("bigint") + 1


def _sort_key(order_columns: Sequence[str], text: Column, hash_first: bool) -> Column:
    values = (
        value
        for name in order_columns
        for value in (column(name).isNull(), column(name))
    )
    parts = [value.alias(f"part{index}") for index, value in enumerate(values)]
    parts.insert(0 if hash_first else len(parts), xxhash64(text).alias("hash"))
    return struct(*parts, _document_size(text).alias("size"))


def _compute_partition_offsets(
    keys_df: DataFrame, num_partitions: int
) -> MaterializedTable:
    """Return the ``first_key`` and the byte and row offsets of each non-empty ``partition``, numbered from 0."""
    totals = (
        keys_df.repartitionByRange(num_partitions, "key")
        .groupBy(spark_partition_id())
        .agg(
            F.min("key").alias("first_key"),
            F.sum("key.size").alias("bytes"),
            count("*").alias("rows"),
        )
    )
    window = Window.orderBy("first_key")
    offsets = (
        (F.sum(name).over(window) - col(name)).alias(f"{name}_before")
        for name in ("bytes", "rows")
    )
    return settle(
        totals.select(
            (row_number().over(window) - 1).alias("partition"), "first_key", *offsets
        ),
        "totals",
    )


def _with_prefix_sums(df: DataFrame, partitions: MaterializedTable) -> DataFrame:
    """Add global exclusive prefix sums: the number of bytes (``offset``) and rows (``rank``) preceding each row."""
    partitioned_df = _with_partition_id(df, partitions).repartitionById(
        max(partitions.size, 1), "partition"
    )
    window = (
        Window.partitionBy("partition")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums_df = partitioned_df.withColumns(
        {
            "offset": F.sum("key.size").over(window) - col("key.size"),
            "rank": count("*").over(window) - 1,
        }
    )
    joined_df = local_sums_df.join(
        broadcast(partitions.rows.drop("first_key")), "partition", "left"
    )
    return joined_df.selectExpr(
        *df.columns, "offset + bytes_before AS offset", "rank + rows_before AS rank"
    )


def _with_partition_id(df: DataFrame, partitions: MaterializedTable) -> DataFrame:
    """Find each key's partition by binary search, with one broadcast join on the partition boundaries per step."""
    boundaries_df = broadcast(
        partitions.rows.select(col("partition").alias("probe"), "first_key")
    )
    # Always evaluates to 0. A literal would make Spark plan the first lookup as a nested loop join.
    result_df = df.withColumn("partition", (col("key.size") < 0).cast("int"))
    for bit in reversed(range(max(partitions.size - 1, 0).bit_length())):
        probed_df = result_df.withColumn("probe", col("partition") + (1 << bit)).join(
            boundaries_df, "probe", "left"
        )
        result_df = probed_df.select(
            *df.columns,
            expr("if(first_key <= key, probe, partition)").alias("partition"),
        )
    return result_df
