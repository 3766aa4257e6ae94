"""Read delivered CSV files as a table of records, regardless of encoding, line endings and column order.

Spark's CSV reader requires one schema and one encoding for all files, and does not expose a record's position in its
file. Deliveries vary from file to file, so they are parsed here with regular expressions, inside the JVM.

Every reader returns the same columns:

- ``file_id`` and ``file_name``, which together identify a file and define its sort order;
- ``encoding``, which is null if the file could not be opened, and ``header``, its list of column names;
- ``unclosed``, true if the file ends inside quotes. Its record boundaries are unknown, so it has no records or header;
- ``record_no``, starting at 1. Every file, even an empty one, also has a row 0 that represents the file itself;
- ``fields``, still quoted; use :func:`field_at` to read one.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    nullif,
    pmod,
    posexplode_outer,
    regexp_replace,
    replace,
    shiftleft,
    struct,
    try_element_at,
    unix_millis,
    url_decode,
    when,
    xxhash64,
)

from roadband.functions import csv_text
from roadband.functions.structs import expand_struct_once
from roadband.sources import csv_chunks
from roadband.sources.folders import Location, to_glob_pattern
from roadband.sources.logs import file_stream_reader
from roadband.workspace import escape_glob_path, create_small_dataframe

DELIVERY_SCHEMA = "file_id bigint, file_name string, file_bytes binary"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
FILE_KEY = ["file_id", "file_name"]

SKIPPED_FILE_SCHEMA = "file_id bigint, file_name string, is_empty boolean"

# In a folder, files up to this size are read and parsed by a single task, which needs several times the file size in
# memory. Larger files are read in chunks, with the same result.
SINGLE_TASK_MAX_BYTES = 8 << 20

# Number of low-order bits of a file id that hold the file name hash. The higher bits hold the modification time.
NAME_HASH_BITS = 20

# Spark's readers cannot open a file if its name, or that of a parent directory, starts with "_" or ".".
HIDDEN_PATH_PATTERN = re.compile(r"/[_.]")


class DeliveryTable:
    """CSV files archived in a Parquet table, one row per file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = Location(spark, path).require("table of CSV files").path

    def files(self) -> DataFrame:
        return self.spark.read.schema(DELIVERY_SCHEMA).parquet(self.path)

    def records(self) -> DataFrame:
        return parse_binary_files(self.files())

    def stream(self, max_files_per_batch: int | None) -> DataFrame:
        """Stream new rows from the table. The limit applies to the table's Parquet files, not the CSV files."""
        return (
            file_stream_reader(self.spark, max_files_per_batch)
            .schema(DELIVERY_SCHEMA)
            .parquet(to_glob_pattern(self.path))
        )


class DropFolder:
    """A landing directory for CSV files of any size. File ids increase with modification time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = Location(spark, path).require("folder of CSV files").path
        self._ordinary: set[str] = set()

    def records(self) -> DataFrame:
        return read_records_from_paths(self.spark, [self.path]).unionByName(
            build_skipped_file_records(self.passed_over())
        )

    def passed_over(self) -> DataFrame:
        """Return the files that Spark's readers skip: zero-byte files and CSV files with hidden paths.

        All other paths are cached and not checked again.
        """
        folder = Location(self.spark, self.path)
        skipped_files = []
        prefix_length = len(folder.uri())
        for file in folder.files(self._ordinary):
            is_hidden = HIDDEN_PATH_PATTERN.search(file.path, prefix_length)
            if file.path.lower().endswith(".csv") if is_hidden else not file.length:
                skipped_files.append(file)
            else:
                self._ordinary.add(file.path)
        skipped_df = create_small_dataframe(
            self.spark, skipped_files, "path string, length bigint, modified bigint"
        )
        return skipped_df.select(
            *_build_file_key(col("path"), col("modified")),
            (col("length") == 0).alias("is_empty")
        )

    def stream(self, max_files_per_batch: int | None) -> DataFrame:
        """Stream the ``path`` of each new file, excluding the skipped files reported by :meth:`passed_over`."""
        reader = (
            file_stream_reader(self.spark, max_files_per_batch)
            .format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
        )
        return reader.load(to_glob_pattern(self.path)).select("path")


def open_deliveries(spark: SparkSession, path: str) -> DropFolder | DeliveryTable:
    """Open a folder of CSV files, or a table of them if the path ends in ``.parquet``. Raises if it does not exist."""
    source_cls = (
        DeliveryTable if str(path).rstrip("/").endswith(".parquet") else DropFolder
    )
    return source_cls(spark, path)


def field_at(index: Column) -> Column:
    """Return the unquoted field at a zero-based index, or null if it is empty or the record is too short."""
    return nullif(csv_text.unquoted(get("fields", index)), lit(""))


def parse_micro_batch(batch: DataFrame) -> DataFrame:
    """Parse a micro-batch from either source into records. The batch limit bounds the paths collected to the driver."""
    if "file_bytes" in batch.columns:
        return parse_binary_files(batch)
    return read_records_from_paths(
        batch.sparkSession, [row.path for row in batch.collect()]
    )


def parse_binary_files(files: DataFrame) -> DataFrame:
    """Parse whole files stored in a ``file_bytes`` column, in one scan and without a shuffle."""
    return _with_fields(_extract_record_texts(files))


def build_skipped_file_records(files: DataFrame) -> DataFrame:
    """Build row 0 for each skipped file, with an empty header."""
    encoding = when(col("is_empty"), csv_text.UTF_8).alias("encoding")
    empty_array = array().cast("array<string>")
    record_no = lit(0).cast("bigint").alias("record_no")
    unclosed = lit(False).alias("unclosed")
    return files.select(
        *FILE_KEY,
        encoding,
        unclosed,
        empty_array.alias("header"),
        record_no,
        empty_array.alias("fields")
    )


def read_records_from_paths(
    spark: SparkSession, paths: list[str], one_task_bytes: int = SINGLE_TASK_MAX_BYTES
) -> DataFrame:
    """Recursively read the files at these paths and parse them into records."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files = reader.load([escape_glob_path(path) for path in paths])
    is_large = col("length") > one_task_bytes
    record_texts = _extract_record_texts(
        files.where(~is_large).select(
            *_file_key_from_metadata(), col("content").alias("file_bytes")
        )
    )
    large_paths = [row.path for row in files.where(is_large).select("path").collect()]
    if large_paths:
        record_texts = record_texts.unionByName(
            csv_chunks.assemble_record_texts(
                _read_lines_with_bom(spark, large_paths), FILE_KEY
            )
        )
    return _with_fields(record_texts)


def _extract_record_texts(files: DataFrame) -> DataFrame:
    file_bytes = col("file_bytes")
    text = csv_text.strip_byte_order_mark(
        csv_text.decode_text(file_bytes, col("encoding"))
    )
    split_files = files.withColumn(
        "encoding", csv_text.detect_encoding(csv_text.is_utf8(file_bytes))
    ).select(
        *FILE_KEY,
        "encoding",
        expand_struct_once(struct(csv_text.split_records(text))).alias("texts")
    )
    with_unclosed_flag = split_files.withColumn(
        "unclosed", csv_text.has_unclosed_quote(try_element_at("texts", lit(-1)))
    )
    with_valid_texts = with_unclosed_flag.withColumn(
        "texts", when(~col("unclosed"), col("texts"))
    )
    with_header = with_valid_texts.select(
        "*",
        expand_struct_once(struct(csv_text.column_names(get("texts", 0)))).alias(
            "header"
        ),
    )
    records = with_header.select(
        *with_header.drop("texts").columns,
        posexplode_outer("texts").alias("record_no", "text")
    )
    return records.withColumn("record_no", coalesce("record_no", lit(0)).cast("bigint"))


def _read_lines_with_bom(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read lines with a ``prefix`` that restores the stripped BOM in non-UTF-8 files, where those bytes are data."""
    bom_paths = [
        path
        for path in paths
        if Location(spark, path).starts_with(csv_text.BYTE_ORDER_MARK)
    ]
    non_utf8_names = []
    if bom_paths:
        non_utf8_lines = _read_lines(spark, bom_paths).where(
            ~csv_text.is_utf8(col("bytes"))
        )
        non_utf8_names = [
            row.file_name
            for row in non_utf8_lines.select("file_name").distinct().collect()
        ]
    needs_bom = col("file_name").isin(non_utf8_names) & (col("block") == 0)
    return _read_lines(spark, paths).withColumn(
        "prefix", when(needs_bom, csv_text.BYTE_ORDER_MARK).otherwise(b"")
    )


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read lines as bytes. Spark's text reader strips a BOM but preserves all other bytes, even invalid UTF-8."""
    block = col("_metadata.file_block_start").alias("block")
    lines = spark.read.text([escape_glob_path(path) for path in paths], lineSep="\n")
    return lines.select(
        *_file_key_from_metadata(), block, col("value").cast("binary").alias("bytes")
    )


def _with_fields(record_texts: DataFrame) -> DataFrame:
    return record_texts.withColumn("fields", csv_text.split_fields(col("text"))).drop(
        "text"
    )


def _file_key_from_metadata() -> list[Column]:
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    return _build_file_key(path, unix_millis(col("_metadata.file_modification_time")))


def _build_file_key(path: Column, modified_millis: Column) -> list[Column]:
    file_name = regexp_replace(path, r"\A\w+:/*", "/")
    file_id = shiftleft(modified_millis, NAME_HASH_BITS) + pmod(
        xxhash64(file_name), lit(1 << NAME_HASH_BITS)
    )
    return [file_id.alias("file_id"), file_name.alias("file_name")]
