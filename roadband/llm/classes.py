"""Group rows into duplicate classes using edges between distinct contents. Exact duplicates need no edge."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from roadband.llm.frames import enrich_from_lookup, settle
from roadband.operators.components import connected_components


def row_order_key(row_id: Column, content: Column) -> Column:
    """Return a sort key that orders rows by id (nulls last), then by content."""
    return struct(
        row_id.isNull().alias("no_id"), row_id.alias("id"), content.alias("content")
    )


def assign_duplicate_classes(
    df: DataFrame, contents_df: DataFrame, edges_df: DataFrame
) -> DataFrame:
    """Add ``class_id``, ``class_size`` and ``kept`` to a DataFrame with ``id`` and ``content`` columns.

    ``class_id`` is the lowest id in the row's connected component. ``contents_df`` has one row per distinct content,
    with its row count in ``copies`` and its minimum :func:`row_order_key` in ``first``. Its other columns are also
    added to the result. ``edges_df`` holds content pairs ``(a, b)``. A row with null content forms its own class.
    """
    components_df = connected_components(edges_df).withColumnRenamed("node", "content")
    keyed_contents_df = contents_df.join(components_df, "content", "left").withColumn(
        "key", coalesce("component", "content")
    )
    keyed_contents_df = settle(
        keyed_contents_df.drop("component"), "placed-contents"
    ).rows
    classes_df = keyed_contents_df.groupBy("key").agg(
        F.min("first").alias("first"), F.sum("copies").alias("class_size")
    )

    def build_content_columns(lookup_row: Column) -> dict[str, Column]:
        return {"first": lookup_row["first"], "class_size": lookup_row["class_size"]}

    content_classes_df = enrich_from_lookup(
        keyed_contents_df,
        col("key"),
        settle(classes_df, "classes"),
        build_content_columns,
    )
    content_lookup = settle(
        content_classes_df.drop("key").withColumnRenamed("content", "key"),
        "content-classes",
    )
    passthrough_columns = [
        name for name in contents_df.columns if name not in ("content", "first")
    ]

    def build_row_columns(lookup_row: Column) -> dict[str, Column]:
        row_key = row_order_key(col("id"), col("content"))
        representative_key = coalesce(lookup_row["first"], row_key)
        return {name: lookup_row[name] for name in passthrough_columns} | {
            "class_id": representative_key["id"],
            "class_size": coalesce(lookup_row["class_size"], lit(1)),
            "kept": representative_key == row_key,
        }

    return enrich_from_lookup(df, col("content"), content_lookup, build_row_columns)


def build_spanning_forest(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return fewer than ``num_nodes`` edges with the same connected components as the edges ``(src, dst)``.

    Nodes are numbered ``0 .. num_nodes - 1``.
    """
    root = np.arange(num_nodes)
    while (roots_differ := root[src] != root[dst]).any():
        src, dst = src[roots_differ], dst[roots_differ]
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    non_root_nodes = np.flatnonzero(root != np.arange(num_nodes))
    return non_root_nodes, root[non_root_nodes]
