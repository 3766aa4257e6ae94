"""Reject documents whose text statistics are outliers for their language and source.

Each document's counts are converted to a feature vector of transformed rates. A group's vectors are hash-partitioned
into blocks of bounded size, a minimum covariance determinant (MCD) estimate is fitted per block, and the block
estimates are averaged (following De Ketelaere, Hubert, Raymaekers and Rousseeuw, "Real-time outlier detection for large
datasets", 2020). All documents therefore contribute to the estimate without one task having to hold a whole group.
Each estimate is then shrunk towards its parent group's, more strongly for smaller groups. Documents are scored by
Mahalanobis distance.
"""

import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    pmod,
    sqrt,
    to_json,
    when,
    xxhash64,
)

from roadband.llm.frames import add_arrow_columns, column, enrich_from_lookup, settle
from roadband.llm.mcd import chi_square_quantile, fit_mcd
from roadband.workspace import MaterializedTable

SYMBOLS = b"#*$%&|<>"
CAPITALS, DIGITS, PUNCTUATION = (
    chars.encode() for chars in (string.ascii_uppercase, string.digits, ".,;:!?")
)
WHITE_SPACE = string.whitespace.encode()
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

COUNT_COLUMNS = "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_capitals n_digits n_punctuation".split()

# SQL expression -> (typical value in prose, minimum standard deviation). Square roots and logarithms stabilise the
# variance of the rates, and the minimums keep a small nonzero rate from being an outlier where most rates are zero.
STATISTICS = {
    "ln(word_chars / n_words)": (1.6, 0.08),
    "sqrt(n_symbols / word_chars)": (0.0, 0.03),
    "sqrt(n_capitals / word_chars)": (0.17, 0.05),
    "sqrt(n_digits / word_chars)": (0.05, 0.1),
    "sqrt(n_punctuation / word_chars)": (0.17, 0.04),
    "sqrt(n_dup_lines / n_lines)": (0.0, 0.2),
    "sqrt(n_repeat_words / n_words)": (0.15, 0.15),
}
PROSE_CENTRE, LEAST_DEVIATIONS = np.array(list(STATISTICS.values())).T

# Prior covariance for prose, assuming twice the minimum standard deviations.
PROSE_COVARIANCE = np.diag((2 * LEAST_DEVIATIONS) ** 2)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base checks, and outlier detection settings for the documents that pass them.

    ``support`` is the fraction of a group assumed to be inliers, and ``confidence`` is the fraction of normally
    distributed vectors that would be kept. A group of n vectors gives its own estimate the weight n⁴ / (n⁴ + h⁴), where
    h is ``half_trust_rows``; with a flatter curve, a heterogeneous language would distort the estimate of even a large
    source. ``block_rows`` is the approximate number of vectors that one task fits at a time.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.6
    confidence: float = 0.9999
    half_trust_rows: int = 50
    block_rows: int = 2000


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
    group_columns: tuple[str, ...] = ("lang", "source"),
) -> DataFrame:
    """Return each document's id, :func:`add_text_counts` columns, ``base_failed``, ``distance`` and ``kept``.

    A document fails the base checks if it has too few words or too many repeated words; null and empty texts have no
    words. Failed documents get a null distance and are excluded from estimation. Vectors are deduplicated before
    fitting, so heavily duplicated documents cannot dominate an estimate. Each source's estimate is shrunk towards its
    language's, each language's towards the corpus's, and the corpus's towards the prose prior, using the same formula
    for every group size.

    The distance threshold is inclusive, and texts are never truncated. A null language or source forms its own group.
    Ids are passed through unchanged, duplicate rows get identical results, and empty input gives empty output. Other
    input columns are ignored, so their names cannot conflict.
    """
    group_values = [column(name).cast("string") for name in group_columns]
    group_keys = [
        to_json(array(*group_values[:depth]).cast("array<string>"))
        for depth in range(len(group_values), -1, -1)
    ]
    keyed_docs = docs.select(
        column(id_column), array(*group_keys), column(text_column)
    ).toDF("id", "groups", "text")
    n_words = col("n_words")
    base_failed = (n_words < max(rules.min_words, 1)) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    text_counts = settle(
        add_text_counts(keyed_docs).drop("text").withColumn("base_failed", base_failed),
        "text-counts",
    ).rows

    features = text_counts.withColumn(
        "vector", when(~col("base_failed"), array(*map(expr, STATISTICS)))
    )
    estimates = _estimate_group_distributions(
        features.where("NOT base_failed"), len(group_keys), rules
    )
    features = enrich_from_lookup(
        features,
        col("groups")[0],
        estimates,
        lambda estimate: {"distance": _mahalanobis_distance(estimate)},
    )

    max_distance = chi_square_quantile(rules.confidence, len(STATISTICS)) ** 0.5
    is_kept = ~col("base_failed") & (col("distance") <= max_distance)
    return features.select(
        col("id").alias(id_column),
        *COUNT_COLUMNS,
        "base_failed",
        "distance",
        is_kept.alias("kept"),
    )


def add_text_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add count columns computed over each full text, all 0 for null. Words are delimited by ASCII whitespace.

    - ``n_words`` and ``word_chars``: words, and the code points in them;
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once;
    - ``n_symbols`` (``#*$%&|<>``), ``n_capitals``, ``n_digits`` and ``n_punctuation``: ASCII characters of each class.
    """

    def count_batch(texts: pa.Array) -> list[tuple]:
        return list(zip(*map(_compute_text_counts, texts.to_pylist())))

    text = coalesce(column(text_column).cast("string"), lit("")).cast("binary")
    return add_arrow_columns(
        docs, text, count_batch, ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    )


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    def count_bytes(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(text) - count_bytes(WHITE_SPACE + CONTINUATION_BYTES)
    repeat_counts = len(lines) - len(set(lines)), _count_repeated_words(words)
    return (
        len(words),
        word_chars,
        count_bytes(SYMBOLS),
        *repeat_counts,
        len(lines),
        *map(count_bytes, (CAPITALS, DIGITS, PUNCTUATION)),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(trigram_counts.__getitem__, trigrams), np.int64, len(trigrams))
        > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))


def _estimate_group_distributions(
    vectors: DataFrame, num_levels: int, rules: QualityRules
) -> MaterializedTable:
    """Estimate the ``centre`` and ``whitening`` matrix of each leaf group in the hierarchy."""

    def compute_whitening(lineages: pa.Array) -> list[list]:
        centres, covariances = _shrink_estimates(
            lineages.flatten().to_numpy().reshape(len(lineages), num_levels, -1), rules
        )
        return [
            centres.tolist(),
            np.linalg.inv(np.linalg.cholesky(covariances)).tolist(),
        ]

    def prepend_fit(group: Column) -> dict[str, Column]:
        return {"lineage": concat(group["fit"], "lineage")}

    fits = _fit_groups(vectors, rules)
    groups = (
        vectors.select("groups")
        .distinct()
        .withColumn("lineage", array().cast("array<double>"))
    )
    for level in range(num_levels):
        groups = enrich_from_lookup(groups, col("groups")[level], fits, prepend_fit)
    estimates = add_arrow_columns(
        groups,
        col("lineage"),
        compute_whitening,
        "centre array<double>, whitening array<array<double>>",
    )
    return settle(
        estimates.select(col("groups")[0].alias("key"), "centre", "whitening"),
        "quality-estimates",
    )


def _fit_groups(vectors: DataFrame, rules: QualityRules) -> MaterializedTable:
    """Compute a ``fit`` array for every group at every level: its distinct vector count, centre and covariance."""
    distinct_vectors = settle(
        vectors.select(explode("groups").alias("key"), "vector").distinct(),
        "quality-vectors",
    ).rows
    group_sizes = settle(distinct_vectors.groupBy("key").count(), "quality-groups")
    dimensions = len(STATISTICS)

    def assign_block(group: Column) -> dict[str, Column]:
        return {
            "block": pmod(xxhash64("vector"), ceil(group["count"] / rules.block_rows))
        }

    def fit_block(block: pa.Table) -> pa.Table:
        points = (
            block["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, dimensions)
        )
        centre, covariance = fit_mcd(
            points[np.lexsort(points.T)], rules.support, LEAST_DEVIATIONS**2
        )
        return pa.table(
            {
                "key": block["key"][:1],
                "size": [len(points)],
                "moments": [np.append(centre, covariance)],
            }
        )

    partitioned = enrich_from_lookup(
        distinct_vectors, col("key"), group_sizes, assign_block
    )
    block_fits = partitioned.groupBy("key", "block").applyInArrow(
        fit_block, "key string, size bigint, moments array<double>"
    )
    # Decimal addition is exact, so the mean does not depend on the order in which blocks are aggregated.
    decimal_moments = (
        col("moments")[i].cast("decimal(24, 14)")
        for i in range(dimensions * (dimensions + 1))
    )
    pooled_fit = array(
        *(value.cast("double") for value in (F.sum("size"), *map(avg, decimal_moments)))
    )
    return settle(
        block_fits.groupBy("key").agg(pooled_fit.alias("fit")), "quality-fits"
    )


def _shrink_estimates(
    lineages: np.ndarray, rules: QualityRules
) -> tuple[np.ndarray, np.ndarray]:
    """Apply hierarchical shrinkage from the corpus level down to each leaf group.

    Each level's estimate is the mean and covariance of a mixture of its own fit and its parent's estimate.
    """
    dimensions = len(STATISTICS)
    centres = PROSE_CENTRE
    covariances = PROSE_COVARIANCE.ravel()
    for fits in lineages.swapaxes(0, 1):
        size, group_centres, group_covariances = np.split(
            fits, [1, 1 + dimensions], axis=1
        )
        weight = size**4 / (size**4 + rules.half_trust_rows**4)
        shift = group_centres - centres
        between_scatter = (shift[:, :, None] * shift[:, None, :]).reshape(len(fits), -1)
        covariances = weight * group_covariances + (1 - weight) * (
            covariances + weight * between_scatter
        )
        centres = centres + weight * shift
    return centres, covariances.reshape(-1, dimensions, dimensions)


def _mahalanobis_distance(estimate: Column) -> Column:
    centred = [col("vector")[i] - estimate["centre"][i] for i in range(len(STATISTICS))]
    whitened = (
        sum(estimate["whitening"][i][j] * centred[j] for j in range(i + 1))
        for i in range(len(centred))
    )
    return sqrt(sum(component**2 for component in whitened))
