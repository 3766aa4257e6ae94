from math import inf, nan

import numpy as np
import pytest

from roadband.llm.embedding_dedup import find_near_duplicate_vectors
from roadband.operators import skew
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import find_connected_components, table

SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize(("dimensions", "cell_rows"), [(64, 4096), (13, 8)])
def test_neighbour_counts_and_components_match_brute_force(
    spark, dimensions, cell_rows
):
    """Many pairs are near the similarity threshold, and a third of the vectors form one dense cluster."""
    rng = np.random.default_rng(dimensions)
    centres = rng.standard_normal((40, dimensions))
    scattered = centres[rng.integers(0, 40, 200)] + 0.23 * rng.standard_normal(
        (200, dimensions)
    )
    dense_cluster = centres[0] + 0.01 * rng.standard_normal((100, dimensions))
    vectors = rng.permutation(
        np.vstack([scattered, dense_cluster, scattered[:15], 3 * scattered[:5]])
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = find_connected_components(len(unit_vectors), lambda a, b: adjacency[a, b])
    expected = [
        (i, int(adjacency[i].sum()), root, i == root, roots.count(root))
        for i, root in enumerate(roots)
    ]
    embeddings_df = table(spark, list(enumerate(vectors.tolist())), SCHEMA)
    assert_rows_equal(
        find_near_duplicate_vectors(embeddings_df, cell_rows=cell_rows), expected
    )


@pytest.mark.parametrize("broadcast_rows", [skew.BROADCAST_ROWS, 0])
def test_handles_edge_case_vectors_with_broadcast_and_shuffle_joins(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [-inf, 1.0],
    ]
    valid = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (None, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
    ]
    result = find_near_duplicate_vectors(
        table(spark, [*enumerate(invalid), *valid], SCHEMA)
    )
    expected = [(20, 3, 20, True, 4)] * 2 + [
        (21, 3, 20, False, 4),
        (None, 3, 20, False, 4),
        (22, 0, 22, True, 1),
    ]
    assert_rows_equal(
        result, [(i, 0, i, True, 1) for i in range(len(invalid))] + expected
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicate_vectors(table(spark, [], SCHEMA))) == []
