"""Manage external tables in the Spark catalog. Dropping an external table or partition does not delete its files."""

import hashlib
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from roadband.sources.folders import Location


def write_buckets(
    rows: DataFrame, folder: Location, key: list[str], buckets: int
) -> None:
    """Write Parquet bucketed and sorted by ``key``, with one file per bucket."""
    writer = rows.repartition(buckets, *key).write.bucketBy(buckets, key).sortBy(key)
    writer.saveAsTable(_table_name_for(folder), "parquet", path=folder.uri())
    drop_bucketed_table(folder)


def register_bucketed_table(
    folder: Location, schema: str, key: list[str], buckets: int
) -> str:
    """Register :func:`write_buckets` output as a table and return its name. Spark reads bucketing metadata only from the catalog."""
    folder.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_table_name_for(folder)} ({schema}) USING parquet"
        f" CLUSTERED BY ({', '.join(key)}) SORTED BY ({', '.join(key)}) INTO {buckets} BUCKETS LOCATION :folder",
        {"folder": folder.uri()},
    )
    return _table_name_for(folder)


def drop_bucketed_table(folder: Location) -> None:
    folder.spark.sql(f"DROP TABLE IF EXISTS {_table_name_for(folder)}")


def add_partitions(
    spark: SparkSession, table: str, partitions: Collection[str]
) -> None:
    """Add any of ``partitions`` missing from the table. Partitions are given as Hive-style paths, e.g. ``a=1/b=2``."""
    if missing_partitions := set(partitions) - _list_partitions(spark, table):
        spark.sql(
            f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(map(_partition_clause, missing_partitions))}"
        )


def drop_partitions_except(
    spark: SparkSession, table: str, partitions: Collection[str]
) -> None:
    """Drop every partition of the table that is not in ``partitions``."""
    if partitions_to_drop := _list_partitions(spark, table) - set(partitions):
        spark.sql(
            f"ALTER TABLE {table} DROP IF EXISTS {', '.join(map(_partition_clause, partitions_to_drop))}"
        )


def _list_partitions(spark: SparkSession, table: str) -> set[str]:
    return {row.partition for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def _partition_clause(partition: str) -> str:
    column_specs = (
        f"{column} = '{value}'"
        for column, value in (segment.split("=") for segment in partition.split("/"))
    )
    return f"PARTITION ({', '.join(column_specs)})"


def _table_name_for(folder: Location) -> str:
    return f"roadband_{hashlib.md5(folder.uri().encode()).hexdigest()}"
