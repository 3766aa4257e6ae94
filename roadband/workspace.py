"""Helpers for intermediate results: materializing to shared storage, caching, and creating small DataFrames."""

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadband.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class MaterializedTable:
    """A DataFrame backed by a stored table, with the row count and any other metrics observed during the write."""

    rows: DataFrame
    size: int
    measures: dict[str, Any] = field(default_factory=dict)


def escape_glob_path(path: str) -> str:
    """Escape wildcard characters in a path, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def new_scratch_path(spark: SparkSession, name_prefix: str) -> str:
    """Return a unique path in the directory shared by all executors."""
    return f"{_get_shared_dir(spark).rstrip('/')}/roadband/{name_prefix}-{uuid.uuid4().hex}"


def store(
    rows: DataFrame, path: str, options: Mapping | None = None, **metrics: Column
) -> MaterializedTable:
    """Write a new Parquet table, collecting its row count and any additional metrics in the same pass.

    Fails if the path exists: nothing in this library overwrites data.
    """
    observation = Observation()
    metric_columns = (expr.alias(name) for name, expr in metrics.items())
    rows.observe(observation, count("*").alias("_size"), *metric_columns).write.options(
        **(options or {})
    ).parquet(path)
    observed_metrics = dict(observation.get)
    row_count = observed_metrics.pop("_size")
    return MaterializedTable(
        rows.sparkSession.read.schema(rows.schema).parquet(escape_glob_path(str(path))),
        row_count,
        observed_metrics,
    )


def materialize(
    rows: DataFrame, name_prefix: str, options: Mapping | None = None, **metrics: Column
) -> MaterializedTable:
    """Truncate lineage by writing a table to the shared directory, where it survives executor loss."""
    return store(
        rows, new_scratch_path(rows.sparkSession, name_prefix), options, **metrics
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions. Lineage is kept, so executor loss only causes recomputation."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow so that reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def _get_shared_dir(spark: SparkSession) -> str:
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return f"file://{_get_local_temp_dir().name}"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="roadband-")
