"""Resample a corpus's sources to target weights using capped water-filling. Uses only built-in DataFrame functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from roadband.llm.frames import column, extend, enrich_from_lookup, settle
from roadband.operators.ordered import numbered
from roadband.operators.skew import lookup_join
from roadband.workspace import MaterializedTable

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Each source's sampling hashes are aggregated into 2**RANGE_BITS range buckets, so only one bucket needs sorting.
RANGE_BITS = 12


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add the number of ``copies`` of each document in the mix; :func:`explode_copies` expands them into rows.

    A budget of ``budget_share`` times the corpus word count is allocated in proportion to ``weights``, a table of
    ``source`` and ``weight``. Each source is capped at ``max_epochs`` times its own word count; the excess is
    redistributed by weight until the budget is allocated or every source is capped. Each document is included once per
    full epoch of its source. For the fractional epoch, whole documents are sampled in a seeded order, which meets the
    target to within half a document.

    Also adds ``size`` (word count), ``source_size``, the source's ``target``, and ``taken`` (size times copies).

    A null text has size 0, and null is treated as a regular source. A source with no positive weight or no words
    contributes nothing; duplicate weight entries are summed. Rows with the same id and text are sampled together, and
    each counts towards the target. Ids may be null. Texts are never truncated, so a very long one may cause its source
    to miss the target by half that text's size. Empty input gives an empty result. Added columns overwrite input
    columns of the same name.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    text = column(text_column).cast("string")
    source_key = _key(column(source_column))
    word_count = coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")
    sample_hash = xxhash64(lit(seed), column(id_column), text)

    doc_stats_df = docs.select(
        source_key.alias("key"), sample_hash.alias("draw"), word_count.alias("size")
    )
    doc_stats = settle(doc_stats_df, "draws", words=F.sum("size"))
    targets = _compute_source_targets(
        doc_stats.rows,
        weights,
        budget_share * (doc_stats.measures["words"] or 0),
        max_epochs,
    )
    plan = settle(
        targets.join(_find_epoch_cutoffs(doc_stats.rows, targets), "key", "left"),
        "mix-plan",
    )

    def build_mix_columns(source_plan: Column) -> dict[str, Column]:
        in_partial_epoch = (_range_bucket(sample_hash) < source_plan["range"]) | (
            sample_hash <= source_plan["last_draw"]
        )
        copies = source_plan["epochs"] + coalesce(in_partial_epoch, lit(False)).cast(
            "int"
        )
        return {
            "size": word_count,
            "source_size": source_plan["source_size"],
            "target": source_plan["target"],
            "copies": copies,
        }

    mixed_df = enrich_from_lookup(docs, source_key, plan, build_mix_columns)
    return extend(
        mixed_df,
        col("size"),
        lambda size: {"size": size, "taken": size * col("copies")},
    )


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``epoch`` column."""
    return mixed_df.where(col("copies") > 0).withColumn(
        "epoch", explode(sequence(lit(1), "copies"))
    )


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign ``weight_cycle`` to the distinct sources round-robin, in code point order with null last."""
    sources = docs.select(
        column(source_column).cast("string").alias("source")
    ).distinct()
    with numbered(
        sources.orderBy(asc_nulls_last("source")), "rank", first=0
    ) as ranked_df:
        weight = lit([float(value) for value in weight_cycle])[
            (col("rank") % len(weight_cycle)).cast("int")
        ]
        return settle(
            ranked_df.select("source", weight.alias("weight")), "weights"
        ).rows


def _compute_source_targets(
    doc_stats: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` word count, split into full ``epochs`` and the remaining words (``rest``)."""
    valid_weights = weights.where((col("weight") > 0) & (col("weight") < float("inf")))
    source_weights = valid_weights.groupBy(_key(col("source")).alias("key")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = doc_stats.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = settle(
        source_sizes.join(source_weights, "key", "left").fillna({"weight": 0.0}),
        "sources",
    )

    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_epochs)
    target = when(
        weight > 0, least(cap, weight * _solve_water_filling(sources, cap, budget))
    ).otherwise(0.0)
    epochs = coalesce(floor(try_divide(target, size)), lit(0)).cast("int")
    remainder = target - epochs * size
    return sources.rows.select(
        "key",
        size,
        target.alias("target"),
        epochs.alias("epochs"),
        remainder.alias("rest"),
    )


def _solve_water_filling(
    sources: MaterializedTable, cap: Column, budget: float
) -> float:
    """Return the water-filling level, in words per unit of weight.

    Each iteration clamps the sources that reach their cap and divides the remaining budget among the others.
    """
    weighted_df = sources.rows.where("weight > 0")
    level = 0.0
    prev_capped_count = -1
    while True:
        is_capped = cap <= col("weight") * level
        sum_aggs = F.sum(when(is_capped, cap).otherwise(0.0)), F.sum(
            when(~is_capped, col("weight"))
        )
        capped_count, capped_words, uncapped_weight = weighted_df.agg(
            count_if(is_capped), *sum_aggs
        ).first()
        if capped_count == prev_capped_count or uncapped_weight is None:
            return level
        level = max(level, (budget - capped_words) / uncapped_weight)
        prev_capped_count = capped_count


def _find_epoch_cutoffs(doc_stats: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each source's fractional-epoch cutoff: its bucket (``range``) and last hash included (``last_draw``)."""
    bucketed_df = doc_stats.withColumn("range", _range_bucket(col("draw")))
    bucket_totals = _add_cumulative_words(bucketed_df, "range").join(
        targets.where("rest > 0").select("key", "rest"), "key"
    )
    cutoff_df = bucket_totals.where("before <= rest AND rest < before + words")
    cutoff_buckets = settle(
        cutoff_df.select("key", "range", expr("rest - before").alias("rest")),
        "mix-ends",
    )

    cutoff_docs = lookup_join(
        bucketed_df,
        cutoff_buckets.rows,
        ["key", "range"],
        lookup_size=cutoff_buckets.size,
    )
    cumulative_df = _add_cumulative_words(cutoff_docs, "draw", "range", "rest")
    cutoff_hash = F.max(when(expr("before + words / 2 <= rest"), col("draw")))
    return cumulative_df.groupBy("key", "range").agg(cutoff_hash.alias("last_draw"))


def _add_cumulative_words(
    df: DataFrame, order_column: str, *extra_group_columns: str
) -> DataFrame:
    totals_df = df.groupBy("key", order_column, *extra_group_columns).agg(
        F.sum("size").alias("words")
    )
    return totals_df.withColumn(
        "before",
        F.sum("words").over(Window.partitionBy("key").orderBy(order_column))
        - col("words"),
    )


def _range_bucket(sample_hash: Column) -> Column:
    return shiftright(sample_hash, 64 - RANGE_BITS)


def _key(source: Column) -> Column:
    """Return a null-safe join key for the source."""
    return coalesce(concat(lit("="), source.cast("string")), lit(""))
