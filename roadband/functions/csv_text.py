"""Regex-based RFC 4180 CSV parsing. A quote starts a quoted field only if it is the field's first character."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    decode,
    is_valid_utf8,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

UTF_8, LATIN_1 = "UTF-8", "ISO-8859-1"
BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# Possessive quantifiers prevent JVM stack overflows on long fields.
UNCLOSED_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:{UNCLOSED_QUOTE_PATTERN}"?)?+[^,\r\n]*+'
RECORD_PATTERN = rf"(?=[^\r\n]){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"
UNTERMINATED_RECORD_PATTERN = rf"\A(?:{FIELD_PATTERN},)*+{UNCLOSED_QUOTE_PATTERN}\z"


def is_utf8(data: Column) -> Column:
    return is_valid_utf8(data.cast("string"))


def detect_encoding(valid_utf8: Column) -> Column:
    """Return UTF-8 if the data is valid UTF-8, otherwise fall back to ISO-8859-1, which accepts any byte sequence."""
    return when(valid_utf8, UTF_8).otherwise(LATIN_1)


def decode_text(data: Column, encoding: Column) -> Column:
    return when(encoding == UTF_8, data.cast("string")).otherwise(decode(data, LATIN_1))


def strip_byte_order_mark(text: Column) -> Column:
    return regexp_replace(text, "\\A\ufeff", "")


def split_records(text: Column) -> Column:
    """Split CSV text into records, dropping line terminators and empty lines."""
    return regexp_extract_all(text, lit(RECORD_PATTERN), 0)


def has_unclosed_quote(record: Column) -> Column:
    """Check whether the record ends inside a quoted field. Returns false for null."""
    return coalesce(record.rlike(UNTERMINATED_RECORD_PATTERN), lit(False))


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quoted_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), quoted_fields).otherwise(split(record, ","))


def unquoted(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(field)


def column_names(header: Column) -> Column:
    """Parse the column names from a header record. A null header gives an empty array."""
    return coalesce(
        transform(split_fields(header), unquoted), array().cast("array<string>")
    )
