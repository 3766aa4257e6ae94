"""Profile the delivered CSV files and reconcile them with the message log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    nullif,
    octet_length,
    posexplode,
    sha2,
    when,
)

from roadband.functions.numbers import parse_integer, parse_number
from roadband.operators.skew import lookup_join
from roadband.sources.csv_files import FILE_KEY, field_at
from roadband.sources.records import has_required_columns, is_data_record
from roadband.workspace import materialize

MANIFEST_SCHEMA = "file_id bigint, file_name string, encoding string, missing_columns string, records bigint, valid_records bigint"

# Ordered from narrowest to widest: each type can represent every value of the preceding types.
TYPE_WIDENING_ORDER = ["empty", "integer", "double", "text"]


def manifest(validated_df: DataFrame) -> DataFrame:
    """Return one row per file with its encoding, missing required columns, and total and valid record counts."""
    return validated_df.groupBy(*FILE_KEY, "encoding", "missing_columns").agg(
        count_if(is_data_record()).alias("records"),
        count_if("valid").alias("valid_records"),
    )


def get_known_ids(validated_df: DataFrame, decoded_df: DataFrame) -> DataFrame:
    """Return the ``accident_id`` of every message and every record in a file with all required columns, valid or not."""
    record_ids_df = validated_df.where(
        has_required_columns() & is_data_record()
    ).select("accident_id")
    return record_ids_df.unionByName(decoded_df.select("accident_id"))


def find_duplicate_files(files_df: DataFrame) -> DataFrame:
    """Return the files that are byte-identical to an earlier file with another name, ignoring empty files.

    Only each file's digest is shuffled, not its contents.
    """
    hashed_df = files_df.select(
        *FILE_KEY,
        sha2("file_bytes", 256).alias("digest"),
        octet_length("file_bytes").cast("bigint").alias("size")
    )
    digests = materialize(hashed_df.where("size > 0"), "digests")
    duplicate_digests_df = (
        digests.rows.groupBy("digest")
        .agg(F.min("file_id").alias("first_file_id"), count("*").alias("deliveries"))
        .where("deliveries > 1")
    )
    joined_df = lookup_join(
        digests.rows, duplicate_digests_df, ["digest"], lookup_size=digests.size // 2
    )
    return joined_df.where("file_id > first_file_id").select(
        *FILE_KEY, "size", "first_file_id", "deliveries"
    )


def infer_column_types(records_df: DataFrame) -> DataFrame:
    """Return one row per file and column with the narrowest type that fits all its values, inferred per file."""
    exploded_df = records_df.select(
        *FILE_KEY,
        "record_no",
        "fields",
        posexplode("header").alias("index", "column_name")
    )
    fields_df = exploded_df.withColumn(
        "text", when(is_data_record(), field_at(col("index")))
    )
    text = col("text")
    type_rank = (
        when(text.isNull(), TYPE_WIDENING_ORDER.index("empty"))
        .when(parse_integer(text).isNotNull(), TYPE_WIDENING_ORDER.index("integer"))
        .when(parse_number(text).isNotNull(), TYPE_WIDENING_ORDER.index("double"))
        .otherwise(TYPE_WIDENING_ORDER.index("text"))
    )
    column_key = (col("index") + 1).alias("column_no"), nullif(
        "column_name", lit("")
    ).alias("column_name")
    return fields_df.groupBy(*FILE_KEY, *column_key).agg(
        lit(TYPE_WIDENING_ORDER)[F.max(type_rank)].alias("inferred_type"),
        count(text).alias("filled_fields"),
        (count_if(is_data_record()) - count(text)).alias("null_fields"),
    )


def reconcile(validated_df: DataFrame, storable_df: DataFrame) -> DataFrame:
    """Count each accident's file records and log messages, and check whether any match on coordinates and severity.

    The two sides are unioned and aggregated rather than joined, so redeliveries cannot cause join fan-out.
    """
    match_columns = ["accident_id", "latitude", "longitude", "severity"]
    file_records_df = validated_df.where("valid AND accident_id IS NOT NULL").select(
        *match_columns, lit(True).alias("from_file")
    )
    version_counts_df = (
        file_records_df.unionByName(
            storable_df.select(*match_columns, lit(False).alias("from_file"))
        )
        .groupBy(match_columns)
        .agg(
            count_if("from_file").alias("records"),
            count_if(~col("from_file")).alias("messages"),
        )
    )
    status = (
        when(F.sum("messages") == 0, "files_only")
        .when(F.sum("records") == 0, "log_only")
        .when(bool_or((col("records") > 0) & (col("messages") > 0)), "matched")
        .otherwise("differs")
    )
    return version_counts_df.groupBy("accident_id").agg(
        F.sum("records").alias("records"),
        F.sum("messages").alias("messages"),
        status.alias("status"),
    )
