"""Tests for the queries that run on a data directory and for the corpus pipeline."""

import random
import zlib

import pytest

import corpus_pipeline
from roadband.llm import queries
from roadband.workspace import materialize
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_extra_columns_unchanged,
    prose,
    table,
)

PIPELINE_SCHEMA = (
    f"{DOCUMENT_SCHEMA}, n_chars bigint, score string, size string, emptied string"
)


def test_language_id_is_accurate_on_held_out_documents(spark, typical_dir):
    docs = queries.read_table(spark, typical_dir, "documents")
    predictions = (
        queries.document_languages(spark, typical_dir)
        .join(docs, "doc_id")
        .drop("text")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    is_correct = [row.lang_pred == row.lang for row in predictions if row.held_out]
    assert (
        len(predictions) == docs.count() and sum(is_correct) / len(is_correct) >= 0.98
    )


def test_quality_scores_beat_majority_baseline_on_held_out_labels(spark, typical_dir):
    labels = queries.read_table(spark, typical_dir, "labels")
    held_out = (
        queries.quality_scores(spark, typical_dir)
        .where("held_out")
        .join(labels, "doc_id")
    )
    positive_rates = dict(held_out.groupBy("quality").avg("predicted").collect())
    assert positive_rates[1] >= 0.9 and 1 - positive_rates[0] >= 0.75


def test_outliers_match_low_quality_labels(spark, typical_dir):
    labels = queries.read_table(spark, typical_dir, "labels")
    results = (
        queries.quality_outliers(spark, typical_dir)
        .where("NOT base_failed")
        .join(labels, "doc_id")
        .collect()
    )
    assert sum(row.kept == (row.quality == 1) for row in results) / len(results) >= 0.98


def test_tokenization_round_trips_and_text_is_extracted_from_every_page(
    spark, typical_dir
):
    assert rows(
        queries.piece_round_trip(spark, typical_dir).select("round_trip").distinct()
    ) == [(True,)]
    assert (
        queries.page_texts(spark, typical_dir)
        .where("n_chars = 0 OR text LIKE '%©%'")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("run", "name", "is_native"),
    [
        (queries.embedding_duplicates, "embeddings", False),
        (queries.url_verdicts, "pages", False),
        (queries.document_duplicates, "documents", False),
        (queries.source_mix, "documents", True),
        (queries.texts_without_repeated_lines, "documents", True),
    ],
)
def test_query_returns_one_row_per_input_row(
    spark, typical_dir, written_plans, run, name, is_native
):
    result = materialize(run(spark, typical_dir), "test").rows
    input_df = queries.read_table(spark, typical_dir, name)
    assert_rows_equal(
        result.select(input_df.columns[0]), input_df.select(input_df.columns[0])
    )
    assert (
        any("Python" in plan or "InArrow" in plan for plan in written_plans)
        != is_native
    )


def test_near_duplicate_is_removed_after_line_dedup_strips_shared_lines(
    spark, tmp_path
):
    rng = random.Random(33)
    original = prose(rng, 300)
    other = prose(rng, 300)
    long_text = prose(rng, 60_000)
    overlapping = "\n".join([*original.split("\n")[:3], prose(rng, 200)])
    docs = [
        (1, original),
        (2, original.replace(" ", " new ", 1)),
        (3, overlapping),
        (4, long_text),
        (5, other),
        (6, other),
    ]
    table(spark, docs, PIPELINE_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")

    # The last document differs from the one stored under the same doc_id in the data directory.
    input_df = table(spark, [*docs[:5], (6, prose(rng, 50))], PIPELINE_SCHEMA)
    cleaned = materialize(
        corpus_pipeline.remove_repeated_lines(spark, input_df, str(tmp_path)), "test"
    )
    deduplicated_df = corpus_pipeline.remove_near_duplicates(
        spark, cleaned.rows, str(tmp_path)
    )
    assert cleaned.size == 6
    assert_rows_equal(deduplicated_df, cleaned.rows.where("doc_id != 2"))


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(
    spark, tmp_path
):
    docs = table(spark, [(1, "Kalo mita."), (2, "12 34"), (3, None)], PIPELINE_SCHEMA)
    assert_rows_equal(
        corpus_pipeline.keep_identified_languages(spark, docs, str(tmp_path)),
        docs.where("doc_id = 1"),
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(16)
    footer = "Kalo mita nuke sori hapo kalo."
    clean = [
        (n, prose(rng, 150, lang), lang, f"s{n % 3}")
        for n, lang in enumerate(["aa", "bb"] * 15)
    ]
    clean[2], clean[4] = ((n, f"{clean[n][1]}\n{footer}", "aa", None) for n in (2, 4))
    duplicates = [
        (40, clean[0][1], "aa", "s0"),
        (41, clean[1][1].replace("\n", " "), None, "s1"),
    ]
    unidentifiable = [
        (50, None, "aa", "s0"),
        (51, "", "aa", "s0"),
        (None, "12 34", "aa", "s0"),
    ]
    docs = table(
        spark, [*clean, clean[5], *duplicates, *unidentifiable], PIPELINE_SCHEMA
    )

    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        columns = docs.columns
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        outputs[name] = docs.collect()
        if name != "sentencepiece":
            assert (
                docs.columns == columns
                and docs.where("coalesce(score, size, emptied) IS NOT NULL").isEmpty()
            )
            assert_extra_columns_unchanged(docs)

    ids = {
        name: sorted(row.doc_id for row in output) for name, output in outputs.items()
    }
    assert ids["language_id"] == sorted([*range(30), 5, 40, 41])
    assert ids["line_dedup"] == sorted([*range(30), 5, 41])
    assert [row.doc_id for row in outputs["line_dedup"] if footer in row.text] == [2]
    assert all(row.n_chars == len(row.text) for row in outputs["line_dedup"])
    assert ids["minhash_dedup"] == list(range(30))
    assert (
        len(ids["source_mix"]) == pytest.approx(45, abs=2)
        and ids["sentencepiece"] == ids["source_mix"]
    )
    assert all(row.n_pieces == len(row.ids) > 150 for row in outputs["sentencepiece"])


def test_line_dedup_keeps_documents_with_any_original_line(spark, tmp_path):
    footer = "Kalo mita nuke sori hapo kalo."
    verse = "Kalo.\nMita.\n\nNuke."
    docs = table(
        spark,
        [(1, footer), (2, f"{verse}\n{footer}"), (3, f"{footer}\n \nKalo.")],
        PIPELINE_SCHEMA,
    )
    result = corpus_pipeline.remove_repeated_lines(spark, docs, str(tmp_path))
    assert_rows_equal(
        result.select("doc_id", "text", "n_chars"),
        [(1, footer, len(footer)), (2, verse, len(verse))],
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    table(spark, [], PIPELINE_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
