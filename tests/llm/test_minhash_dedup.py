import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from roadband.llm import minhash_dedup
from roadband.llm.darts import compute_signatures
from roadband.llm.minhash_dedup import (
    LshConfig,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from roadband.llm.shingles import compute_shingles, weighted_jaccard_matrix
from roadband.workspace import create_small_dataframe
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    find_connected_components,
    prose,
    table,
    words,
)


def count_shingles(text: str) -> Counter:
    tokens = text.lower().split()
    return Counter(
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, 1) if tokens else 0)
    )


def jaccard(a: Counter, b: Counter) -> float:
    return (a & b).total() / max((a | b).total(), 1)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Return chains of progressively edited copies, plus texts that share a long passage but are not near-duplicates."""
    rng, docs = random.Random(3), []
    for length in (30, 60, 120, 200):
        variants = [words(rng, length)]
        for _ in range(25):
            variant = list(rng.choice(variants))
            for _ in range(rng.randint(0, 4)):
                variant[rng.randrange(length)] = words(rng, 1, "bb")[0]
            variants.append(variant)
        docs += variants
    passage = words(rng, 80)
    docs += [passage + words(rng, rng.randint(8, 30)) for _ in range(30)]
    rng.shuffle(docs)
    return [" ".join(tokens) for tokens in docs] + [
        "One two",
        "one  TWO",
        "one",
        "la " * 40,
        "la " * 45,
        "la " * 90,
    ]


def test_weighted_jaccard_matrix_matches_brute_force(texts):
    sample = [*texts[-40:], "", " \n"]
    counts = [count_shingles(text) for text in sample]
    expected = [[jaccard(a, b) if a is not b else 0 for b in counts] for a in counts]
    assert np.allclose(
        weighted_jaccard_matrix(compute_shingles(pa.array(sample), 5)), expected
    )


@pytest.mark.parametrize("size", [3, 40, 5000])
def test_signature_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    elements = np.arange(size, dtype=np.uint64)
    weights = rng.exponential(2, (2, size))
    signatures = compute_signatures(
        np.array([0, size, size, 2 * size]), np.tile(elements, 2), weights.ravel(), 4000
    )
    assert (
        abs(
            (signatures[0] == signatures[2]).mean()
            - weights.min(0).sum() / weights.max(0).sum()
        )
        < 0.03
    )
    assert not signatures[1].any()
    assert (
        compute_signatures(np.array([0, size]), elements, weights[1], 4000)
        == signatures[2]
    ).all()


@pytest.mark.parametrize("block_shingles", [250_000, 2000])
def test_duplicate_classes_match_brute_force_regardless_of_block_size(
    spark, texts, block_shingles
):
    counts = [count_shingles(text) for text in texts]
    roots = find_connected_components(
        len(texts), lambda a, b: jaccard(counts[a], counts[b]) >= 0.8
    )
    assert 20 < len(set(roots)) < len(texts) - 40

    result = find_near_duplicate_classes(
        table(spark, list(enumerate(texts))), LshConfig(block_shingles=block_shingles)
    )
    assert_rows_equal(
        result,
        [
            (doc_id, root, roots.count(root), doc_id == root)
            for doc_id, root in enumerate(roots)
        ],
    )


def get_max_output_rows(plan) -> int:
    """Return the maximum output row count of any operator in an executed physical plan."""
    node_type = plan.getClass().getSimpleName()
    metrics = plan.metrics()
    if node_type == "AdaptiveSparkPlanExec":
        return get_max_output_rows(plan.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return get_max_output_rows(plan.plan())
    row_counts = [
        metrics.apply(name).value()
        for name in ("numOutputRows", "pythonNumRowsReceived")
        if metrics.contains(name)
    ]
    return max(
        [
            0,
            *row_counts,
            *(
                get_max_output_rows(plan.children().apply(i))
                for i in range(plan.children().size())
            ),
        ]
    )


def test_prunes_low_overlap_members_without_exploding_shingles(spark, monkeypatch):
    rng = random.Random(5)
    passage = words(rng, 200)
    suffixes = [words(rng, 120, "bb") for _ in range(30)]
    near_duplicates = [passage + words(rng, 3, "cc") for _ in range(40)]
    suffix_variants = [
        passage + suffix + words(rng, 2, "cc") for suffix in suffixes[:10]
    ]
    group = [
        " ".join(tokens)
        for tokens in [
            *near_duplicates,
            *suffix_variants,
            *(passage + suffix for suffix in suffixes),
        ]
    ]
    counts = [count_shingles(text) for text in group]
    doc_freq = Counter(shingle for shingles in counts for shingle in shingles)
    overlaps = [
        sum(count for shingle, count in shingles.items() if doc_freq[shingle] > 1)
        / shingles.total()
        for shingles in counts
    ]
    expected = [(text,) for text, overlap in zip(group, overlaps) if overlap >= 0.8]
    assert len(expected) == len(group) - 20

    row_counts = []
    original_settle = minhash_dedup.settle

    def spy_settle(df, purpose):
        df.collect()
        row_counts.append(get_max_output_rows(df._jdf.queryExecution().executedPlan()))
        return original_settle(df, purpose)

    monkeypatch.setattr(minhash_dedup, "settle", spy_settle)
    member_rows = [
        (b"pivot", b"%d" % index, shingles.total(), 4, group[index])
        for index, shingles in enumerate(counts)
    ]
    members_df = create_small_dataframe(
        spark,
        member_rows,
        "pivot binary, content binary, shingles bigint, blocks bigint, text string",
    )
    assert_rows_equal(
        minhash_dedup._prune_low_overlap_members(members_df, LshConfig()).select(
            "text"
        ),
        expected,
    )
    assert len(group) <= max(row_counts) <= 4 * len(group)


def test_keeps_one_row_per_duplicate_class_for_edge_case_rows(spark):
    long_text = prose(random.Random(4), 60_000)
    docs = [
        (1, None),
        (2, None),
        (3, ""),
        (4, ""),
        (5, "a b"),
        (5, "a b"),
        (None, "a b"),
        (None, "c d"),
    ]
    result = drop_near_duplicates(
        table(spark, [*docs, (7, long_text), (6, f"{long_text} and more")])
    ).cache()
    expected = [
        (1, None),
        (2, None),
        (3, ""),
        (5, "a b"),
        (None, "c d"),
        (6, f"{long_text} and more"),
    ]
    assert_rows_equal(result.select("doc_id", "text"), expected)
    assert_extra_columns_unchanged(result)


def test_empty_input_returns_no_duplicate_classes(spark):
    assert rows(find_near_duplicate_classes(table(spark, []))) == []
