"""Parse CSV files that are too large for a single task.

Spark splits these files into blocks of lines, and each task packs its lines into chunks of bounded size. A chunk may
start inside a quoted field, which can only be determined from the preceding chunks. Statistics are therefore computed
for both possible start states, a prefix scan resolves the actual state, and each chunk is then split within its own
partition. Only records that span a chunk boundary are shuffled. The statistics also detect files that end with an
unclosed quote. These files are not split, since everything after the last opening quote would become one record.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_sort,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    struct,
    substr,
    try_element_at,
    when,
)

from roadband.functions import csv_text
from roadband.operators.ordered import prefix_scan
from roadband.operators.skew import lookup_join
from roadband.workspace import MaterializedTable, materialize

# A chunk can be several megabytes, and Parquet would otherwise buffer thousands of rows in memory.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": 4}


def assemble_record_texts(lines: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Return the ``encoding``, ``header``, ``record_no`` and ``text`` of every record. The header is record 0.

    ``lines`` must come directly from the file scan and contain the file key, the ``block`` each line starts in, its
    ``bytes``, and a ``prefix`` to prepend to the first line of the block.
    """
    key_cols = list(file_key)
    indexed_lines = lines.withColumn("position", monotonically_increasing_id())
    raw_chunks = indexed_lines.mapInArrow(
        _pack_lines_into_chunks, indexed_lines.schema
    ).drop("prefix")
    chunks = materialize(
        _with_chunk_stats(raw_chunks), "csv-chunks", SMALL_ROW_GROUP_OPTIONS
    )
    start_states = materialize(
        _resolve_chunk_start_states(chunks.rows, key_cols), "csv-starts"
    )

    has_unclosed_quote = max_by("ends_inside", struct("block", "position")).alias(
        "unclosed"
    )
    files = start_states.rows.groupBy(*key_cols, "encoding").agg(has_unclosed_quote)
    start_states = MaterializedTable(
        start_states.rows.drop("block").join(
            files.where("unclosed"), key_cols, "left_anti"
        ),
        start_states.size,
    )

    chunk_bytes = chunks.rows.select(*key_cols, "block", "position", "bytes")
    header_states = MaterializedTable(
        start_states.rows.where("records_before <= 1"), start_states.size
    )
    files = files.join(
        _split_chunks_into_records(chunk_bytes, header_states, key_cols)
        .where("record_no = 0")
        .select(*key_cols, "text"),
        key_cols,
        "left",
    )
    files = materialize(
        files.withColumn("header", csv_text.column_names(col("text"))), "csv-headers"
    )

    records = _split_chunks_into_records(chunk_bytes, start_states, key_cols).where(
        "record_no > 0"
    )
    records_with_header = lookup_join(
        records, files.rows.drop("text"), key_cols, lookup_size=files.size
    )
    return records_with_header.unionByName(files.rows.withColumn("record_no", lit(0)))


def _pack_lines_into_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate each batch's lines into one row per file and block, keeping the position of the first line."""
    previous_key = None
    for batch in batches:
        key_arrays = [
            batch[name]
            for name in batch.schema.names
            if name not in ("bytes", "position")
        ]
        key_changes = [
            pc.not_equal(array[1:], array[:-1]).to_numpy(zero_copy_only=False)
            for array in key_arrays
        ]
        start_offsets = np.flatnonzero(np.r_[True, np.any(key_changes, axis=0)])
        line_groups = pa.ListArray.from_arrays(
            np.r_[start_offsets, len(batch)].astype(np.int32), batch["bytes"]
        )
        chunk_bytes = pc.binary_join(line_groups, pa.scalar(b"\n", batch["bytes"].type))
        is_block_start = np.r_[
            [array[0] for array in key_arrays] != previous_key,
            np.ones(len(start_offsets) - 1, bool),
        ]
        previous_key = [array[-1] for array in key_arrays]
        chunks = batch.take(start_offsets)
        empty_bytes = pa.scalar(b"", chunk_bytes.type)
        prefixed_bytes = pc.binary_join_element_wise(
            pc.if_else(is_block_start, chunks["prefix"], empty_bytes),
            chunk_bytes,
            empty_bytes,
        )
        yield chunks.set_column(
            batch.schema.get_field_index("bytes"), "bytes", prefixed_bytes
        )


def _with_chunk_stats(chunks: DataFrame) -> DataFrame:
    """Add each chunk's count of record starts and its final quote state, for a start outside and inside quotes."""
    text = decode("bytes", csv_text.LATIN_1)
    split_chunks = chunks.withColumns(
        {
            "outside": _split_record_fragments(text, lit(False)),
            "inside": _split_record_fragments(text, lit(True)),
        }
    )
    ends_in_quotes = {
        state: csv_text.has_unclosed_quote(try_element_at(state, lit(-1)))
        for state in ("outside", "inside")
    }
    return split_chunks.select(
        *chunks.columns,
        csv_text.is_utf8(col("bytes")).alias("valid_utf8"),
        size("outside").alias("begun_if_outside"),
        (size("inside") - 1).alias("begun_if_inside"),
        ends_in_quotes["outside"].cast("int").alias("opens"),
        ends_in_quotes["inside"].cast("int").alias("stays_open"),
    )


def _resolve_chunk_start_states(chunks: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return each chunk's file encoding, start and end quote states, and the number of records started before it.

    A chunk preserves the quote state, toggles it, or resets it by ending in the same state regardless of how it starts.
    A chunk therefore starts inside quotes if an odd number of chunks opened a quote, counting from the last reset.
    """
    scanned = prefix_scan(
        chunks.drop("bytes"), key_cols, "position", totals={"opened": col("opens")}
    )
    opened_before = col("opened") - col("opens")
    resets_state = col("opens") == col("stays_open")
    scanned = prefix_scan(
        scanned,
        key_cols,
        "position",
        previous={"settled_at": when(resets_state, opened_before)},
    )
    starts_in_quotes = (opened_before - coalesce("settled_at", lit(0))) % 2 == 1
    records_started = when(starts_in_quotes, col("begun_if_inside")).otherwise(
        col("begun_if_outside")
    )
    scanned = prefix_scan(
        scanned, key_cols, "position", totals={"begun": records_started}
    )

    encodings = chunks.groupBy(key_cols).agg(
        csv_text.detect_encoding(bool_and("valid_utf8")).alias("encoding")
    )
    return scanned.join(encodings, key_cols).select(
        *key_cols,
        "block",
        "position",
        "encoding",
        starts_in_quotes.alias("starts_inside"),
        (when(starts_in_quotes, col("stays_open")).otherwise(col("opens")) == 1).alias(
            "ends_inside"
        ),
        (col("begun") - records_started).alias("records_before"),
    )


def _split_chunks_into_records(
    chunks: DataFrame, start_states: MaterializedTable, key_cols: list[str]
) -> DataFrame:
    """Return the ``record_no`` and ``text`` of the records in the chunks listed in ``start_states``."""
    chunks_with_state = lookup_join(
        chunks,
        start_states.rows,
        [*key_cols, "position"],
        lookup_size=start_states.size,
    )
    starts_in_quotes = col("starts_inside")
    index = col("index")

    def explode_fragments(df: DataFrame) -> DataFrame:
        split_chunks = df.withColumn(
            "pieces",
            _split_record_fragments(
                csv_text.decode_text(col("bytes"), col("encoding")), starts_in_quotes
            ),
        )
        with_last_index = split_chunks.withColumn("last", size("pieces") - 1)
        is_continuation = starts_in_quotes & (index == 0)
        return with_last_index.select(
            "*", posexplode_outer("pieces").alias("index", "text")
        ).select(
            *key_cols,
            "block",
            "position",
            (col("records_before") + index - starts_in_quotes.cast("int")).alias(
                "record_no"
            ),
            when(is_continuation, substr("text", lit(2)))
            .otherwise(col("text"))
            .alias("text"),
            (is_continuation | (col("ends_inside") & (index == col("last")))).alias(
                "is_part"
            ),
        )

    partial_records = explode_fragments(
        chunks_with_state.where("starts_inside OR ends_inside")
    ).where("is_part")
    sorted_fragments = array_sort(collect_list(struct("block", "position", "text")))
    reassembled = partial_records.groupBy(*key_cols, "record_no").agg(
        array_join(sorted_fragments["text"], "\n").alias("text")
    )
    return (
        explode_fragments(chunks_with_state)
        .where("NOT is_part")
        .select(reassembled.columns)
        .unionByName(reassembled)
    )


def _split_record_fragments(text: Column, starts_in_quotes: Column) -> Column:
    """Split a chunk into full and partial records, prepending a quote if it starts inside a quoted field."""
    return csv_text.split_records(
        when(starts_in_quotes, concat(lit('"'), text)).otherwise(text)
    )
