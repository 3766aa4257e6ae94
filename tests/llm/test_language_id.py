import random
import re
from dataclasses import replace

import numpy as np
import pytest

from roadband.llm.language_id import (
    FRAGMENT_CHARS,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import SYLLABLES, assert_extra_columns_unchanged, prose, table


@pytest.fixture(scope="module")
def training(spark):
    """Return an imbalanced training set in which one language accounts for 90% of the rows."""
    rng = random.Random(12)
    languages = ["aa"] * 540 + ["bb", "cc"] * 30
    docs = [
        (None, prose(rng, rng.randint(1, 400), language), language)
        for language in languages
    ]
    return table(
        spark, [*docs, (1, None, "dd"), (2, "123", "dd"), (3, "no label", None)]
    )


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training, sample_rows=150, landmarks=48)


def test_identifies_held_out_texts_of_any_length(model):
    rng = random.Random(13)
    cases = [
        (language, length)
        for language in SYLLABLES
        for length in (3, 10, 100, 3000)
        for _ in range(10)
    ]
    texts = [prose(rng, length, language) for language, length in cases]
    predicted, scores = model.predict(texts)
    assert model.languages == tuple(SYLLABLES) and predicted == [
        language for language, _ in cases
    ]
    assert scores.min() > 0.5 and model.predict(texts[5:6])[1] == scores[5]


def test_training_is_independent_of_partitioning(training, model):
    retrained = train_language_model(
        training.repartition(7), sample_rows=150, landmarks=48
    )
    assert np.array_equal(retrained.weights, model.weights)


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    rng = random.Random(14)
    long_text = prose(rng, 2000, "aa") + prose(rng, 60_000, "cc")
    docs_df = table(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 + 3 😀"),
            (None, long_text),
            (4, "KALO!!"),
            (4, "KALO!!"),
        ],
    )
    result = identify_languages(docs_df.withColumnRenamed("source", "Score"), model)
    expected = [(1, "und"), (2, "und"), (3, "und"), (None, "cc"), (4, "aa"), (4, "aa")]
    assert_rows_equal(result.select("doc_id", "lang_pred"), expected)
    assert result.where("lang_pred = 'und' AND score = 0").count() == 3
    assert rows(filter_by_language(result, ["aa"], 0.5).select("doc_id")) == [
        (4,),
        (4,),
    ]
    assert_extra_columns_unchanged(result)


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rng = random.Random(27)
    languages = list(SYLLABLES)
    labelled = [(prose(rng, 12, language), language) for language in languages * 6]
    mixed_texts = [
        prose(rng, 9, primary) + " " + prose(rng, 3, secondary)
        for primary in languages
        for secondary in languages
    ]

    def normalise(text: str) -> str:
        return re.sub(r"\W+", " ", f" {text.lower()} ")

    def extract_ngrams(texts: list[str]) -> list[set[str]]:
        return [
            {text[start : start + n] for n in range(1, 5) for start in range(len(text))}
            for text in texts
        ]

    def compute_kernel(left: list[str], right: list[str]) -> np.ndarray:
        return np.array(
            [
                [len(a & b) / (len(a) * len(b)) ** 0.5 for b in extract_ngrams(right)]
                for a in extract_ngrams(left)
            ]
        )

    landmarks = [normalise(text) for text, _ in labelled]
    design = compute_kernel(
        landmarks + [text[: FRAGMENT_CHARS[len(text) % 5]] for text in landmarks],
        landmarks,
    )
    targets = np.array(
        [[language == label for language in languages] for _, label in labelled * 2]
    )
    coefficients = np.linalg.solve(
        design.T @ design + 0.01 * compute_kernel(landmarks, landmarks),
        design.T @ targets,
    )
    outputs = np.maximum(
        compute_kernel(list(map(normalise, mixed_texts)), landmarks) @ coefficients, 0
    )

    predicted, scores = train_language_model(
        table(spark, [(None, *row) for row in labelled])
    ).predict(mixed_texts)
    assert predicted == [languages[index] for index in outputs.argmax(axis=1)]
    assert np.allclose(scores, outputs.max(axis=1) / outputs.sum(axis=1), atol=0.05)


def test_training_covers_ends_of_long_texts_and_deduplicates_sample(spark):
    rng = random.Random(28)
    suffix_languages = {"one": "bb", "other": "cc"}
    docs = [
        (None, prose(rng, 1500) + prose(rng, 250, suffix_languages[label]), label)
        for label in [*suffix_languages] * 2
    ]
    model = train_language_model(
        table(spark, docs + [(None, "Kalo mita.", "one")] * 3000), sample_rows=6
    )
    assert model.predict(
        [prose(rng, 40, language) for language in suffix_languages.values()]
    )[0] == list(suffix_languages)


def test_breaks_ties_by_language_sort_order(model):
    uniform_model = replace(model, weights=np.ones_like(model.weights))
    assert uniform_model.predict(["да но"])[0] == ["aa"]


def test_model_without_training_data_predicts_undetermined(spark):
    model = train_language_model(table(spark, []))
    assert model.predict(["kalo"])[0] == ["und"]
    assert rows(identify_languages(table(spark, []), model)) == []
