"""Compare operators with brute-force results, using low size thresholds to exercise the large-data code paths."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, when

from roadband.functions.places import arc_to_chord_metres, position
from roadband.operators import skew
from roadband.operators.boxes import SPATIAL_AXES
from roadband.operators.components import connected_components
from roadband.operators.latest import top_n_rows, latest_per_key, read_log_tail
from roadband.operators.ordered import numbered, prefix_scan, with_range_blocks
from roadband.operators.proximity import build_proximity_edges, aggregate_within_radius
from roadband.workspace import create_small_dataframe
from tests import brute_force
from tests.compare import assert_rows_equal, rows


@pytest.mark.parametrize("only_hot", [(), ("key",)])
def test_prefix_scan_matches_sequential_scan_per_key(spark, only_hot):
    rng = Random(1)
    order_values = sorted(rng.sample(range(10_000), 599)) + [2**62]
    keys = ["hot"] * 50 + ["warm"] * 20 + [f"cold {n}" for n in range(80)]
    data = [
        (
            rng.choice(keys),
            order_value,
            rng.randrange(5),
            rng.choice([None, None, order_value]),
        )
        for order_value in order_values
    ]
    expected = []
    running_totals = Counter()
    last_non_null = {}
    for key, order_value, amount, mark in data:
        running_totals[key] += amount
        expected.append((key, order_value, running_totals[key], last_non_null.get(key)))
        last_non_null[key] = last_non_null.get(key) if mark is None else mark

    df = create_small_dataframe(
        spark, data, "key string, at bigint, amount int, mark bigint"
    )
    blocked_df = with_range_blocks(df.repartition(5), "at", only_hot)
    result_df = prefix_scan(
        blocked_df,
        ["key"],
        "at",
        totals={"sum": col("amount")},
        previous={"last": col("mark")},
    )
    assert_rows_equal(result_df.select("key", "at", "sum", "last"), expected)
    assert (
        blocked_df.groupBy(*only_hot, "block").count().agg(F.max("count")).first()[0]
        < len(data) / 10
    )


def test_row_numbers_are_contiguous_across_partitions(spark):
    df_with_empty_partitions = spark.range(1000, numPartitions=9).where(
        "id BETWEEN 200 AND 299 OR id >= 700"
    )
    with numbered(df_with_empty_partitions, "number", first=7) as result_df:
        assert_rows_equal(
            result_df, list(zip([*range(200, 300), *range(700, 1000)], range(7, 407)))
        )


def test_row_numbers_are_stable_after_executor_loss(spark, lose_executors):
    sorted_df = (
        spark.range(5000)
        .selectExpr("-id AS value")
        .repartitionByRange(6, "value")
        .sortWithinPartitions("value")
    )
    with numbered(sorted_df, "number") as result_df:
        lose_executors()
        assert_rows_equal(
            result_df, [(value, value + 5000) for value in range(-4999, 1)]
        )


@pytest.mark.parametrize(("flood", "tail_size"), [(0, 60), (900, 1000)])
def test_log_tail_contains_latest_keys(spark, flood, tail_size):
    log_df = spark.range(1000).selectExpr(
        "id AS version", f"if(id < {1000 - flood}, id % 7, -1) AS key"
    )

    def get_latest_three(df):
        return top_n_rows(latest_per_key(df, ["key"], "version"), 3, desc("version"))

    tail_df = read_log_tail(log_df, ["key"], "version", 3)
    assert tail_df.count() == tail_size
    assert_rows_equal(get_latest_three(tail_df), get_latest_three(log_df))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_matches_standard_join(spark, how):
    join_key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    skewed_df = spark.range(9000).select(join_key.alias("key"), "id")
    lookup_df = spark.range(1, 6000, 2).select(
        col("id").alias("key"), explode(lit(["x", "y"])).alias("value")
    )
    assert_rows_equal(
        skew.lookup_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_detects_frequent_keys_with_few_false_positives(spark):
    skewed_df = spark.range(20_000, numPartitions=7).selectExpr(
        "if(id % 50 = 0, -1, id) AS key"
    )
    frequent_keys = {
        row.key
        for row in skewed_df.where(skew.is_frequent(skewed_df, ["key"], 0.02))
        .distinct()
        .collect()
    }
    assert -1 in frequent_keys and len(frequent_keys) <= 50


def test_deduplication_keeps_highest_row_per_key_and_batch(spark):
    df = spark.range(3000, numPartitions=2).select((col("id") % 2).alias("key"), "id")
    assert_rows_equal(
        skew.deduplicate_within_batches(df, ["key"], keep_highest="id"),
        [(0, 1498), (1, 1499), (0, 2998), (1, 2999)],
    )


def group_by_component(components_df) -> set[frozenset]:
    members = defaultdict(set)
    for node, component in rows(components_df):
        members[component].add(node)
    assert all(component in nodes for component, nodes in members.items())
    return set(map(frozenset, members.values()))


@pytest.mark.parametrize(
    ("finishing_edges", "node_type"),
    [(10_000, "bigint"), (120, "bigint"), (120, "string")],
)
def test_connected_components_of_chains_stars_and_pairs(
    spark, finishing_edges, node_type
):
    rng = Random(2)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, 1000 + n) for n in range(200)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(120)
    ]
    if node_type == "string":
        edges = [(f"A-{a}", f"A-{b}") for a, b in edges]
    edges_df = create_small_dataframe(
        spark, edges + edges[:9], f"a {node_type}, b {node_type}"
    )
    components_df = connected_components(edges_df, finishing_edges)
    assert group_by_component(components_df) == brute_force.groups(edges)


def generate_random_locations(rng, count: int, spread_degrees: float) -> np.ndarray:
    """Generate random locations around a town, the antimeridian and the North Pole."""
    town = [40, -100] + rng.uniform(-spread_degrees, spread_degrees, (count, 2))
    antimeridian = [0, 180] + rng.uniform(-spread_degrees, spread_degrees, (count, 2))
    antimeridian[:, 1] -= 360 * (antimeridian[:, 1] > 180)
    pole = np.column_stack(
        [90 - rng.uniform(0, spread_degrees, count), rng.uniform(-180, 180, count)]
    )
    return np.vstack([town, antimeridian, pole, town[:20]])


def test_radius_aggregation_matches_brute_force_for_dense_points(spark):
    rng = np.random.default_rng(4)
    centres = generate_random_locations(rng, 60, 0.003)
    points = generate_random_locations(rng, 700, 0.0015)
    values = rng.integers(1, 1000, len(points))
    within_radius = brute_force.pairwise_haversine_metres(centres, points) <= 100
    expected = [
        (n, int(mask.sum()), int(values[mask].max()))
        for n, mask in enumerate(within_radius)
        if mask.any()
    ]

    schema = "latitude double, longitude double, value bigint"
    centres_df = create_small_dataframe(
        spark, zip(*centres.T, range(len(centres))), schema
    ).withColumns(position())
    measures = {"n": lit(1), "top": col("value")}
    points_df = create_small_dataframe(
        spark, zip(*points.T, values), schema
    ).withColumns(position() | measures)
    aggregates_df = aggregate_within_radius(
        centres_df,
        points_df,
        arc_to_chord_metres(100),
        {"n": F.sum, "top": F.max},
        crowded=4,
    )
    assert_rows_equal(
        centres_df.join(aggregates_df, list(SPATIAL_AXES)).select("value", "n", "top"),
        expected,
    )


def test_proximity_edges_yield_same_components_as_all_nearby_pairs(spark):
    rng = np.random.default_rng(5)
    locations = generate_random_locations(rng, 250, 0.006)
    seconds = rng.integers(0, 60, 770) * 300.0
    # Add two dense clusters that are just out of range of each other, except for one bridging point.
    cluster = [10, 10] + rng.uniform(0, 0.0003, (80, 2))
    locations = np.vstack(
        [locations, cluster, cluster + [0.00211, 0], [[10.00209, 10.00015]]]
    )
    seconds = np.r_[seconds, np.zeros(161)]
    ids = np.r_[rng.integers(0, 3000, 770), 3000 + np.arange(161)]

    adjacency = (brute_force.pairwise_haversine_metres(locations, locations) <= 200) & (
        abs(seconds[:, None] - seconds) <= 600
    )
    expected = brute_force.groups(ids[np.argwhere(adjacency)].tolist())
    points_df = create_small_dataframe(
        spark,
        zip(ids, *locations.T, seconds),
        "id bigint, latitude double, longitude double, t double",
    )
    edges = rows(
        build_proximity_edges(
            points_df.withColumns(position()), arc_to_chord_metres(200), 600, crowded=4
        )
    )
    assert brute_force.groups(edges) == expected
    assert len(expected) > 50 and len(edges) < adjacency.sum() / 5
