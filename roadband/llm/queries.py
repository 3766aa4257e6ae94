"""Queries that run the operators on Parquet tables. Each query takes a Spark session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
)

from roadband.llm.clustering import cluster_vectors
from roadband.llm.conversation_repair import repair_conversations
from roadband.llm.embedding_dedup import find_near_duplicate_vectors
from roadband.llm.html_extraction import extract_main_text
from roadband.llm.language_id import identify_languages, train_language_model
from roadband.llm.line_dedup import deduplicate_lines
from roadband.llm.minhash_dedup import find_near_duplicate_classes
from roadband.llm.mixing import assign_round_robin_weights, mix_sources
from roadband.llm.piece_encoding import encode_pieces
from roadband.llm.piece_model import load_piece_model
from roadband.llm.quality_classifier import score_quality, train_quality_model
from roadband.llm.quality_rules import apply_quality_rules
from roadband.llm.sharding import assign_shards, write_shards
from roadband.llm.url_filter import ALLOW, BLOCK, filter_urls
from roadband.workspace import new_scratch_path

SITE_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

MIN_GOOD_SCORE = 0.7

WEIGHT_CYCLE = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.95, its connected component and a keep flag."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = encode_pieces(
        read_table(spark, data_dir, "documents"), load_piece_model(), verify=True
    )
    return encoded.select("doc_id", "ids", count_pieces(col("ids")), "round_trip")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed by the site rules, falling back to keyword matching."""
    verdicts = filter_urls(read_table(spark, data_dir, "pages"), SITE_RULES)
    return verdicts.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_hits",
        "soft_hits",
        "terms",
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether they are typical for its language and source."""
    results = apply_quality_rules(read_table(spark, data_dir, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(4) == 2
    scored = score_quality(
        docs,
        train_quality_model(
            docs, read_table(spark, data_dir, "labels").where(~held_out)
        ),
    )
    predicted = (col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that each document contributes to a mix 1.5 times the size of the corpus."""
    mixed = build_standard_mix(read_table(spark, data_dir, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(3) == 1
    predictions = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, allowing one edit for lines of at least ten characters.

    Shorter lines must match exactly, because a single edit can produce a different word.
    """
    deduplicated = deduplicate_lines(
        read_table(spark, data_dir, "documents"), max_edits=1, min_chars=10
    )
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed", "emptied")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and a keep flag."""
    return find_near_duplicate_classes(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to eight shards of similar byte size, then read back each document's shard and position.

    Identical texts go to the same shard. Shards are balanced by size, not assigned by key, so ``grown_shard`` is null.
    """
    assigned = assign_shards(
        read_table(spark, data_dir, "documents"), shards=8, group_copies=True
    )
    written = write_shards(assigned, new_scratch_path(spark, "shards"))
    checksum = crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return written.select(
        "doc_id",
        "size",
        checksum,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        grown_shard,
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each 64-dimensional embedding to one of eight clusters, adding inertia metrics and a centroid hash."""
    clustering = cluster_vectors(
        read_table(spark, data_dir, "embeddings"),
        dimensions=64,
        clusters=8,
        rounds=10,
        seed=3,
    )
    centroid_hash = sha2(array_join(col("centroid").cast("array<string>"), ","), 256)
    enriched = clustering.members.join(
        broadcast(clustering.clusters.withColumn("centroid_sha256", centroid_hash)),
        "cluster",
    )
    cluster_columns = "cluster_inertia", "inertia", "centroid_sha256"
    return enriched.select(
        "vec_id", "cluster", "distance", *cluster_columns, "n_compared"
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversation turns after the minimum-cost edits that make user and assistant roles alternate."""
    return repair_conversations(read_table(spark, data_dir, "conversations")).turns()


QUERIES = {
    query.__name__: query
    for query in (
        url_verdicts,
        page_texts,
        document_languages,
        quality_outliers,
        quality_scores,
        texts_without_repeated_lines,
        document_duplicates,
        embedding_duplicates,
        source_mix,
        piece_round_trip,
        document_shards,
        embedding_clusters,
        repaired_conversations,
    )
}


def build_standard_mix(docs: DataFrame) -> DataFrame:
    return mix_sources(
        docs, assign_round_robin_weights(docs, WEIGHT_CYCLE), BUDGET_SHARE, MAX_EPOCHS
    )


def count_pieces(ids: Column) -> Column:
    return coalesce(array_size(ids), lit(0)).cast("bigint").alias("n_pieces")


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
