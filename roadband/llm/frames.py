"""Helpers for adding columns to DataFrames with arbitrary schemas and for materializing intermediate results."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode, md5, struct, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType

from roadband.operators.skew import lookup_join
from roadband.workspace import MaterializedTable, materialize

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Python workers process about this much input at a time, so their memory use does not depend on Spark's batch size.
SLICE_LENGTH = 1 << 20

TYPICAL_ARRAY_LENGTH = 8

ColumnDeriver = Callable[[Column], Mapping[str, Column]]


def column(name: str) -> Column:
    """Return the column with exactly this name, quoted so that it may contain dots."""
    return col("`" + name.replace("`", "``") + "`")


def digest(value: Column) -> Column:
    """Return the 16-byte MD5 hash of a value, or null if the value is null."""
    return unhex(md5(value.cast("string")))


def settle(rows: DataFrame, purpose: str, **measures: Column) -> MaterializedTable:
    """Materialize a DataFrame to the shared directory and clean up the shuffle files used to compute it."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(rows, purpose, {"compression": "zstd"}, **measures)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def extend(rows: DataFrame, value: Column, derive: ColumnDeriver) -> DataFrame:
    """Add columns derived from an expensive expression. ``explode`` stops Catalyst from inlining it into each use."""
    temp_column = _unique_column_name(rows, "value")
    return (
        rows.withColumn(temp_column, explode(array(value)))
        .withColumns(dict(derive(col(temp_column))))
        .drop(temp_column)
    )


def enrich_from_lookup(
    rows: DataFrame,
    key: Column,
    table: DataFrame | MaterializedTable,
    derive: ColumnDeriver,
) -> DataFrame:
    """Left join ``table`` on ``key`` and add columns derived from the matching row, a struct that is null if unmatched.

    A DataFrame uses a shuffle hash join, which suits nearly unique keys. A materialized table uses a lookup join, for
    keys that may be skewed. It is broadcast only if its row count times its estimated field count is small.
    """
    key_column = _unique_column_name(rows, "key")
    match_column = _unique_column_name(rows, "found")
    keyed_df = rows.withColumn(key_column, key)
    source_df = table.rows if isinstance(table, MaterializedTable) else table
    lookup_df = source_df.select(
        col("key").alias(key_column),
        struct(*source_df.drop("key").columns).alias(match_column),
    )
    if isinstance(table, MaterializedTable):
        joined_df = lookup_join(
            keyed_df,
            lookup_df,
            [key_column],
            "left",
            table.size * _estimate_field_count(source_df.schema),
        )
    else:
        joined_df = keyed_df.join(lookup_df.hint("shuffle_hash"), key_column, "left")
    return joined_df.withColumns(dict(derive(col(match_column)))).drop(
        key_column, match_column
    )


def add_arrow_columns(
    rows: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    slice_length: int = SLICE_LENGTH,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to Arrow slices of one string or array column."""
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    @arrow_udf(result_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch, slice_length):
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(compute(chunk), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        # Python workers are reused across tasks and would otherwise retain this memory.
        pa.default_memory_pool().release_unused()

    return extend(
        rows,
        compute_udf(source),
        lambda value: {name: value[name] for name in result_type.names},
    )


def iter_slices(values: pa.Array, length: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``length`` bytes or list items each, without splitting any value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_fn(values).fill_null(0).to_numpy() + 16, dtype=np.int64)
        // length
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


def _estimate_field_count(data_type: DataType) -> int:
    if isinstance(data_type, StructType):
        return sum(_estimate_field_count(field.dataType) for field in data_type)
    return (
        TYPICAL_ARRAY_LENGTH * _estimate_field_count(data_type.elementType)
        if isinstance(data_type, ArrayType)
        else 1
    )


def _unique_column_name(rows: DataFrame, name: str) -> str:
    existing_names = {existing.lower() for existing in rows.columns}
    while name in existing_names:
        name += "_"
    return name
