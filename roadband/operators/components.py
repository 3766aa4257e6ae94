"""Connected components of an undirected graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from roadband.operators.skew import lookup_join
from roadband.workspace import MaterializedTable, materialize

# Once the graph has been contracted to this many edges, a single task finishes it with union-find.
SINGLE_TASK_MAX_EDGES = 200_000


def connected_components(
    edges_df: DataFrame, single_task_max_edges: int = SINGLE_TASK_MAX_EDGES
) -> DataFrame:
    """Return ``node`` and ``component``, the id of one member, for every node with an edge ``(a, b)`` to another node.

    The graph is contracted iteratively: every node merges into the lowest-hash node in its neighbourhood, which
    removes a constant fraction of the nodes regardless of path length (Lacki, Mirrokni and Wlodarczyk, "Connected
    Components at Scale via Local Contractions", 2018). Each iteration is materialized to truncate the lineage.
    """
    graph = materialize(_normalize_edges(edges_df), "edges")
    contractions = []
    while graph.size > single_task_max_edges:
        leaders = materialize(
            _select_leaders(graph.rows, seed=len(contractions)), "leaders"
        )
        contractions.append(leaders)
        partly_relabelled_df = materialize(
            _relabel_endpoint(graph.rows, "a", leaders), "edges"
        ).rows
        graph = materialize(
            _normalize_edges(_relabel_endpoint(partly_relabelled_df, "b", leaders)),
            "edges",
        )

    node_type = graph.rows.schema["a"].dataType.simpleString()
    components_df = graph.rows.coalesce(1).mapInArrow(
        _union_find, f"node {node_type}, component {node_type}"
    )
    for leaders in reversed(contractions):
        leader_components = materialize(
            components_df.withColumnRenamed("node", "leader"), "components"
        )
        joined_df = lookup_join(
            leaders.rows,
            leader_components.rows,
            ["leader"],
            "left",
            leader_components.size,
        )
        components_df = joined_df.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components_df


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.where("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _select_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = least(
        *(
            struct(
                xxhash64(endpoint, lit(seed)).alias("rank"), col(endpoint).alias("id")
            )
            for endpoint in "ab"
        )
    )
    endpoints_df = edges_df.select(
        explode(array("a", "b")).alias("node"), min_hash_endpoint.alias("first")
    )
    return endpoints_df.groupBy("node").agg(F.min("first")["id"].alias("leader"))


def _relabel_endpoint(
    edges_df: DataFrame, endpoint: str, leaders: MaterializedTable
) -> DataFrame:
    joined_df = lookup_join(
        edges_df,
        leaders.rows.withColumnRenamed("node", endpoint),
        [endpoint],
        lookup_size=leaders.size,
    )
    return joined_df.withColumn(endpoint, col("leader")).drop("leader")


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link roots to lower-indexed roots and compress paths until both endpoints of every edge share a root."""
    endpoint_arrays = [(batch["a"], batch["b"]) for batch in batches]
    if not endpoint_arrays:
        return
    a, b = (pa.concat_arrays(chunks) for chunks in zip(*endpoint_arrays))
    nodes = pc.unique(pa.concat_arrays([a, b]))
    a, b = (pc.index_in(endpoints, nodes).to_numpy() for endpoints in (a, b))

    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes.take(root)})
