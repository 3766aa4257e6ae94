"""Range checks, and strict casts that return null where Spark's built-in casts would fail or be too permissive."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

DECIMAL_PATTERN = r"\A *+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *+\z"
INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"


def is_in_range(column: str, low: float, high: float) -> Column:
    """Null-safe ``between`` that returns false for null, so it can be negated. Still supports predicate pushdown."""
    return col(column).isNotNull() & col(column).between(low, high)


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinities. Relies on Spark ordering NaN above every number."""
    return coalesce(F.abs(value) <= sys.float_info.max, lit(False))


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double. Values such as ``NaN``, ``41,5``, ``1d`` and ``1e999`` give null."""
    value = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & is_finite(value), value)


def parse_integer(text: Column) -> Column:
    """Parse a string as a 64-bit integer. A decimal point, an exponent or an overflow gives null."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def cut_to_int(value: Column) -> Column:
    """Truncate a double toward zero, returning null on 32-bit overflow."""
    return value.try_cast("int")
