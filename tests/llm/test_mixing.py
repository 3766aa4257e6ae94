import random

import pytest
from pyspark.sql import functions as F

from roadband.llm.mixing import assign_round_robin_weights, mix_sources, explode_copies
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import assert_extra_columns_unchanged, table

WEIGHT_SCHEMA = "source string, weight double"


def water_fill(sizes: dict, weights: dict, budget: float, max_epochs: int) -> dict:
    targets, unallocated = {}, set(sizes)
    while unallocated:
        level = (budget - sum(targets.values())) / sum(
            weights[source] for source in unallocated
        )
        capped = {
            source
            for source in unallocated
            if level * weights[source] > max_epochs * sizes[source]
        }
        targets |= {
            source: min(level * weights[source], max_epochs * sizes[source])
            for source in capped or unallocated
        }
        unallocated -= capped or unallocated
    return targets


def test_sources_meet_water_filling_targets(spark):
    rng = random.Random(15)
    doc_counts = {"B": 9000, "a": 10, "b": 2500, "é": 600, "": 1500, None: 1200}
    doc_sizes = [
        (source, rng.randint(0, 12))
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    docs_df = table(
        spark,
        [
            (doc_id, "w\t" * size, None, source)
            for doc_id, (source, size) in enumerate(doc_sizes)
        ],
    )
    weights = dict(zip(["", "B", "a", "b", "é", None], [3.0, 1.0, 2.0] * 2))
    assert_rows_equal(
        assign_round_robin_weights(docs_df, (3, 1, 2)), list(weights.items())
    )

    source_sizes = {
        source: sum(size for doc_source, size in doc_sizes if doc_source == source)
        for source in doc_counts
    }
    targets = water_fill(source_sizes, weights, 1.2 * sum(source_sizes.values()), 3)
    mixed_df = mix_sources(
        docs_df, table(spark, list(weights.items()), WEIGHT_SCHEMA), 1.2, 3
    ).cache()
    totals_df = mixed_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.min("copies"), F.max("copies")
    )
    for (
        source,
        size,
        target,
        sampled_size,
        min_copies,
        max_copies,
    ) in totals_df.collect():
        assert size == source_sizes[source] and target == pytest.approx(targets[source])
        assert (
            abs(sampled_size - target) <= 6
            and max_copies - min_copies <= 1
            and max_copies <= 3
        )
    assert (
        explode_copies(mixed_df).agg(F.sum("size")).first()
        == mixed_df.agg(F.sum("taken")).first()
    )

    repartitioned_df = mix_sources(
        docs_df.repartition(5),
        table(spark, list(weights.items()), WEIGHT_SCHEMA),
        1.2,
        3,
    )
    assert (
        "Python" not in repartitioned_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_rows_equal(
        repartitioned_df.select("doc_id", "copies"), mixed_df.select("doc_id", "copies")
    )


def test_handles_edge_case_rows_and_infeasible_budget(spark):
    docs = [
        (1, None, None, "a"),
        (None, "w " * 200_000, None, "a"),
        *[(2, "x y", None, "a")] * 2,
    ]
    docs += [
        (3, "", None, "wordless"),
        (4, "z", None, "unlisted"),
        (5, "z", None, "unwanted"),
    ]
    weights = [
        ("a", 1.0),
        ("a", 1.0),
        ("wordless", 1.0),
        ("unwanted", float("nan")),
        ("absent", 5.0),
    ]
    name_collision_df = table(spark, docs).withColumnRenamed("lang", "Size")
    mixed_df = mix_sources(
        name_collision_df,
        table(spark, weights, WEIGHT_SCHEMA),
        budget_share=9,
        max_epochs=2,
    )
    expected = [
        (1, 0, 2),
        (None, 200_000, 2),
        (2, 2, 2),
        (2, 2, 2),
        (3, 0, 0),
        (4, 1, 0),
        (5, 1, 0),
    ]
    assert_rows_equal(mixed_df.select("doc_id", "size", "copies"), expected)
    assert_extra_columns_unchanged(mixed_df)


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [])
    assert rows(mix_sources(empty_df, assign_round_robin_weights(empty_df, (1,)))) == []
