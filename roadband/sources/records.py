"""Validate accident records from CSV files and assign reject reasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, col, concat_ws, struct, when

from roadband.functions.numbers import cut_to_int, parse_number
from roadband.functions.structs import expand_struct_once
from roadband.sources.csv_files import FILE_KEY, field_at

# Maps each required CSV header to the column that holds its raw text.
REQUIRED_COLUMNS = {
    "ID": "accident_id",
    "Start_Time": "start_time_text",
    "Start_Lat": "latitude_text",
    "Start_Lng": "longitude_text",
    "Severity": "severity_text",
}
RECORD_KEY = [*FILE_KEY, "record_no"]

MISSING_COLUMN = "missing_column"
HIDDEN_NAME = "hidden_name"
UNCLOSED_QUOTE = "unclosed_quote"

REJECT_SCHEMA = "file_id bigint, file_name string, record_no bigint, accident_id string, reason string, bad_text string"


def validate_records(records: DataFrame) -> DataFrame:
    """Extract the required fields by header name, cast them, and validate each row.

    ``valid`` is true if the file has all required columns and the record's coordinates and severity are numeric; value
    ranges are not validated. ``reason`` is set on rejected rows: invalid records in an otherwise valid file, and row 0
    of a file that lacks a required column, cannot be opened or has an unclosed quote. Row 0 represents the whole file.
    """
    field_indexes = {
        column: array_position("header", name).cast("int") - 1
        for name, column in REQUIRED_COLUMNS.items()
    }
    indexed_df = records.withColumns(field_indexes)
    missing_columns = concat_ws(
        ",", *(when(col(column) < 0, name) for name, column in REQUIRED_COLUMNS.items())
    )
    raw_df = indexed_df.select(
        *RECORD_KEY,
        "encoding",
        "unclosed",
        missing_columns.alias("missing_columns"),
        *(field_at(col(column)).alias(column) for column in REQUIRED_COLUMNS.values()),
    )
    numeric_cols = {
        "latitude": parse_number(col("latitude_text")),
        "longitude": parse_number(col("longitude_text")),
        "severity": cut_to_int(parse_number(col("severity_text"))),
    }
    typed_df = raw_df.withColumns(numeric_cols).select(expand_struct_once(struct("*")))

    is_readable = has_required_columns() & is_data_record()
    invalid_field = coalesce(*(when(col(name).isNull(), name) for name in numeric_cols))
    read_error = when(col("encoding").isNull(), HIDDEN_NAME).when(
        col("unclosed"), UNCLOSED_QUOTE
    )
    file_error = read_error.otherwise(MISSING_COLUMN)
    return typed_df.withColumns(
        {
            "accident_id": when(is_readable, col("accident_id")),
            "valid": is_readable & invalid_field.isNull(),
            "reason": when(is_readable, invalid_field).when(
                ~has_required_columns() & ~is_data_record(), file_error
            ),
            "bad_text": coalesce(
                *(
                    when(is_readable & (invalid_field == name), col(f"{name}_text"))
                    for name in numeric_cols
                )
            ),
        }
    ).drop(*(f"{name}_text" for name in numeric_cols))


def has_required_columns() -> Column:
    return col("missing_columns") == ""


def is_data_record() -> Column:
    return col("record_no") > 0


def rejects(validated_df: DataFrame) -> DataFrame:
    """Return rejected records with their reject reason and the offending text."""
    return validated_df.where(col("reason").isNotNull()).select(
        *RECORD_KEY, "accident_id", "reason", "bad_text"
    )
