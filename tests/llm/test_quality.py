import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from roadband.llm import quality_classifier
from roadband.llm.mcd import chi_square_quantile, fit_mcd, squared_mahalanobis_distances
from roadband.llm.quality_classifier import (
    _train_dictionary,
    score_quality,
    train_quality_model,
)
from roadband.llm.quality_rules import (
    LEAST_DEVIATIONS,
    PROSE_CENTRE,
    PROSE_COVARIANCE,
    STATISTICS,
    QualityRules,
    add_text_counts,
    apply_quality_rules,
)
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import assert_extra_columns_unchanged, junk, prose, table

LABEL_SCHEMA = "doc_id bigint, quality int"


def brute_force_counts(text: str | None) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    trigrams = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {
        i + j
        for i in range(len(words) - 2)
        for j in range(3)
        if trigrams[tuple(words[i : i + 3])] > 1
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        text,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_counts_match_brute_force(spark):
    rng = random.Random(9)
    texts = [
        "".join(rng.choices("ab  \n\t\x0b\r#|é😀\u00a0\x1f", k=rng.randint(0, 90)))
        for _ in range(300)
    ]
    texts += [None, "a a a a", "a a a a", prose(rng, 100_000)]
    counts_df = add_text_counts(table(spark, [(None, text) for text in texts]))
    columns = (
        "text",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert_rows_equal(counts_df.select(*columns), list(map(brute_force_counts, texts)))


def test_mcd_is_robust_to_one_third_outliers():
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.8], [0.8, 1]])
    inliers = rng.multivariate_normal([5, 5], covariance, 4000)
    points = np.vstack([inliers, rng.normal([9, 0], 0.5, (2000, 2))])
    centre, fitted_covariance = fit_mcd(points, 0.6, np.full(2, 1e-6))
    assert np.allclose(centre, 5, atol=0.1) and np.allclose(
        fitted_covariance, covariance, atol=0.2
    )


def test_outliers_are_detected_per_group(spark):
    rng = random.Random(10)
    duplicated_junk = junk(rng, 200)
    groups = {
        "clean": [(prose(rng, 200), "aa", "web") for _ in range(200)],
        "usual for its source": [
            (prose(rng, 200).upper(), "aa", "headlines") for _ in range(60)
        ],
        "small group": [(prose(rng, 200), "aa", None), (prose(rng, 200), None, None)],
        "unusual for its source": [
            (prose(rng, 200).upper(), "aa", "web") for _ in range(5)
        ],
        "junk": [(junk(rng, 200), "aa", source) for source in ["web"] * 20 + ["rare"]],
        "flood": [(duplicated_junk, "aa", "web")] * 400,
        "failed": [
            (text, "aa", "web")
            for text in (None, "", prose(rng, 49), "one two three " * 40)
        ],
    }
    labelled_rows = [(name, *row) for name, group in groups.items() for row in group]
    docs = table(
        spark, labelled_rows, "doc_id string, text string, lang string, source string"
    )
    result = apply_quality_rules(docs, QualityRules(block_rows=100))
    passing_groups = "clean", "usual for its source", "small group"
    expected = [
        (name, name == "failed", name in passing_groups, len(group))
        for name, group in groups.items()
    ]
    assert_rows_equal(result.groupBy("doc_id", "base_failed", "kept").count(), expected)


def test_mcd_matches_reweighted_exhaustive_search():
    rng = np.random.default_rng(1)
    variance_floor = np.full(2, 0.05)

    def compute_moments(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return points.mean(axis=0), np.cov(points.T, bias=True) + np.diag(
            variance_floor
        )

    for _ in range(10):
        points = np.vstack([rng.normal(0, 1, (8, 2)), rng.normal(9, 3, (4, 2))])
        fits = (
            compute_moments(points[list(subset)])
            for subset in combinations(range(12), 8)
        )
        distances = squared_mahalanobis_distances(
            points, *min(fits, key=lambda fit: np.linalg.det(fit[1]))
        )
        cutoff = max(
            1, np.median(distances) / chi_square_quantile(0.5, 2)
        ) * chi_square_quantile(0.975, 2)
        assert all(
            map(
                np.allclose,
                fit_mcd(points, 0.66, variance_floor),
                compute_moments(points[distances <= cutoff]),
            )
        )


def test_distances_match_mixture_of_mcd_fit_and_prose_prior(spark):
    rng = random.Random(29)
    docs = table(
        spark, [(n, (junk if n < 5 else prose)(rng, 60 + n)) for n in range(40)]
    )
    result = apply_quality_rules(
        docs, QualityRules(half_trust_rows=20), group_columns=()
    )
    metrics = np.array(
        result.selectExpr("distance", "double(kept)", *STATISTICS).collect()
    )
    distances = metrics[:, 0]
    is_kept = metrics[:, 1]
    features = metrics[:, 2:]

    components = [
        (16 / 17, *fit_mcd(features, 0.6, LEAST_DEVIATIONS**2)),
        (1 / 17, PROSE_CENTRE, PROSE_COVARIANCE),
    ]
    centre = sum(weight * mean for weight, mean, _ in components)
    second_moment = sum(
        weight * (covariance + np.outer(mean, mean))
        for weight, mean, covariance in components
    )
    expected = squared_mahalanobis_distances(
        features, centre, second_moment - np.outer(centre, centre)
    )
    assert (
        np.allclose(distances**2, expected)
        and (is_kept == (expected <= chi_square_quantile(0.9999, 7))).all()
    )


def test_group_sizes_49_and_50_give_consistent_results(spark):
    rng = random.Random(30)
    texts = [junk(rng, 90)] + [prose(rng, 100 + n).title() for n in range(49)]
    docs = [
        (n, text, "aa", f"of {size}")
        for size in (49, 50)
        for n, text in enumerate(texts[:size])
    ]
    docs += [(100 + n, prose(rng, 100 + n), "aa", "web") for n in range(200)]
    pairs = (
        apply_quality_rules(table(spark, docs))
        .where("doc_id < 49")
        .groupBy("doc_id", "kept")
    )
    pair_stats = pairs.agg(
        count("*"), F.max("distance") / F.min("distance") < (50 / 49) ** 4
    )
    assert_rows_equal(pair_stats, [(n, n > 0, 2, True) for n in range(49)])


def test_tiny_corpus_falls_back_to_prose_prior(spark):
    rng = random.Random(0)
    result = apply_quality_rules(
        table(spark, [(None, junk(rng, 90)), (1, prose(rng, 90))])
    )
    assert_rows_equal(result.select("doc_id", "kept"), [(None, False), (1, True)])
    assert rows(apply_quality_rules(table(spark, []))) == []


def test_compression_classifier_separates_held_out_junk_from_prose(spark):
    rng = random.Random(11)
    texts = [(prose if n % 4 else junk)(rng, rng.randint(40, 900)) for n in range(500)]
    edge_cases = [(1000, None), (1001, ""), (None, prose(rng, 100_000)), (1, texts[1])]
    docs = table(spark, [*enumerate(texts), *edge_cases])
    labels = [(n, int(n % 4 > 0)) for n in range(300)]
    labels += [(1, 1), (300, None), (None, 1), (301, 7), (9999, 0), (1000, 1)]

    scored = score_quality(
        docs,
        train_quality_model(docs, table(spark, labels, LABEL_SCHEMA), sample_rows=200),
    ).cache()
    held_out = (
        scored.where("doc_id BETWEEN 300 AND 499").select("doc_id", "score").collect()
    )
    assert (
        np.mean([(score >= 0.7) == (doc_id % 4 > 0) for doc_id, score in held_out])
        >= 0.98
    )
    assert scored.where("score BETWEEN 0 AND 1").count() == len(texts) + len(edge_cases)
    assert scored.where("doc_id IS NULL").first().score > 0.7
    assert_extra_columns_unchanged(scored)


def test_dictionary_training_handles_mostly_empty_texts():
    assert _train_dictionary([b""] * 1700 + [b"xy" * 1024] * 300, 1 << 17)
    assert all(
        _train_dictionary([text], 1 << 17) for text in (b"a", b"\n", b"some text")
    )


@pytest.mark.parametrize("block_bytes", [1 << 24, 1])
def test_model_learns_long_text_suffixes_and_scores_match_direct_compression(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(quality_classifier, "BLOCK_BYTES", block_bytes)
    rng = random.Random(31)
    suffix_langs = ["bb", "cc"]
    docs = table(
        spark,
        [
            (n, prose(rng, 900) + prose(rng, 150, suffix_langs[n % 2]))
            for n in range(40)
        ],
    )
    labels = table(spark, [(n, n % 2) for n in range(40)], LABEL_SCHEMA)
    model = train_quality_model(docs, labels, dictionary_bytes=8192)

    def compressed_size(text: bytes, dictionary: bytes) -> int:
        frame_options = {"write_dict_id": False, "write_content_size": False}
        compressor = zstandard.ZstdCompressor(
            6, zstandard.ZstdCompressionDict(dictionary), **frame_options
        )
        return sum(
            len(compressor.compress(text[start : start + 1024]))
            for start in range(0, len(text), 1024)
        )

    def compute_score(text: bytes) -> float:
        bytes_saved = compressed_size(text, model.dictionaries.bad) - compressed_size(
            text, model.dictionaries.good
        )
        advantage = (bytes_saved + 128 * model.typical_advantage) / (len(text) + 128)
        return float(1 / (1 + np.exp(-model.slope * advantage - model.intercept)))

    texts = [prose(rng, 400, lang) for lang in suffix_langs]
    expected = [compute_score(text.encode()) for text in texts]
    assert expected[0] < 0.3 and expected[1] > 0.7
    scored = score_quality(
        table(spark, list(enumerate([*texts, ""]))).withColumnRenamed("lang", "Score"),
        model,
    )
    assert_rows_equal(
        scored.select("doc_id", "score"), list(enumerate([*expected, 0.5]))
    )


def test_score_falls_back_to_prior_when_a_class_is_missing(spark):
    docs = table(spark, [(1, "some text"), (2, None)])
    for labels, prior in (([], 0.5), ([(1, 1), (2, 1)], 0.75)):
        model = train_quality_model(docs, table(spark, labels, LABEL_SCHEMA))
        assert_rows_equal(score_quality(docs, model).select("score"), [(prior,)] * 2)
    assert rows(score_quality(table(spark, []), model)) == []
