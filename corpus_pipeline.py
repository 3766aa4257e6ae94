"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes a session, the previous stage's output and the data directory. All but the last preserve the input
columns. Null and malformed rows are handled as documented by each stage's operator, and empty input gives empty output.
Texts are never truncated, and extra columns pass through unchanged, even if an operator adds a column of the same name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from roadband.llm.frames import settle
from roadband.llm.language_id import (
    has_letter,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from roadband.llm.line_dedup import deduplicate_lines
from roadband.llm.minhash_dedup import drop_near_duplicates
from roadband.llm.mixing import explode_copies
from roadband.llm.piece_encoding import encode_pieces
from roadband.llm.piece_model import load_piece_model
from roadband.llm.queries import count_pieces, read_table, build_standard_mix
from roadband.sources.folders import Location

MIN_LANGUAGE_SCORE = 0.4


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a low language score, using a model trained on the ``lang`` labels.

    If no document has both a letter and a ``lang``, there is no training data and only the letter filter is applied.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(has_letter(col("text")))
    identified = identify_languages(_pack_rows(docs, "text"), model)
    return filter_by_language(identified, model.languages, MIN_LANGUAGE_SCORE).select(
        "row.*"
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, drop documents that lose all their non-blank lines, and recompute ``n_chars``."""
    deduplicated = deduplicate_lines(_pack_rows(docs, "doc_id", "text", blank="text"))
    text_length = length("text").cast("bigint")
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", text_length)
    )
    return (
        deduplicated.where(~col("emptied"))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Line deduplication has already removed the lines that a near duplicate shares with its source, so documents are
    compared on both their current text and, if the data directory has it, their original text.
    """
    has_originals = Location(spark, f"{sf_dir}/documents.parquet").exists()
    return drop_near_duplicates(
        docs,
        originals=read_table(spark, sf_dir, "documents") if has_originals else None,
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the target source weights. Each document appears zero, one or two times, with its original id."""
    return explode_copies(
        build_standard_mix(_pack_rows(docs, "doc_id", "text", "source"))
    ).select("row.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, token ``ids`` and ``n_pieces``. Null text gives null ``ids``."""
    encoded = encode_pieces(docs, load_piece_model())
    return encoded.select("doc_id", "lang", "source", "ids", count_pieces(col("ids")))


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("minhash_dedup", remove_near_duplicates),
    ("source_mix", mix_to_target_weights),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name).rows
    return docs


def _pack_rows(
    docs: DataFrame, *input_columns: str, blank: str | None = None
) -> DataFrame:
    """Select an operator's input columns plus a ``row`` struct that protects the original columns from overwrites.

    The column named by ``blank`` is set to null in the struct to avoid shuffling it twice.
    """
    row = (
        struct("*").withField(blank, lit(None).cast("string")) if blank else struct("*")
    )
    return docs.select(*input_columns, row.alias("row"))
