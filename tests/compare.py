"""Helpers for comparing results as multisets of rows. Floats use a tolerance; all other values must match exactly."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "accident_files",
    "accident_history",
    "accident_messages",
    "model_bundles",
    "prediction_writes",
    "stored_predictions",
)


def query(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the tables in a data directory."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timestamps as naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted((tuple(map(_normalize_value, row)) for row in result), key=_sort_key)


def assert_rows_equal(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with exact-valued columns first, so that floating-point error cannot reorder rows."""
    float_values = [
        value
        for cell in row
        for value in (cell if isinstance(cell, tuple) else [cell])
        if type(value) is float
    ]
    exact_values = [repr(cell) for cell in row if not isinstance(cell, float | tuple)]
    return exact_values, [
        (math.isnan(value), 0 if math.isnan(value) else value) for value in float_values
    ]


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            map(_values_equal, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
