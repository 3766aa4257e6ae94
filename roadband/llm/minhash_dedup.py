"""Near-duplicate detection using DartMinHash LSH banding followed by exact similarity verification.

1. Compute a signature for every text without a shuffle, then collapse exact duplicates into one text.
2. Texts that match in a band share a bucket. A bucket's *pivot* is the text with the most collisions across all its
   bands, which is usually the original that the others were copied from. All buckets with the same pivot form a
   candidate *group*, so near-duplicates are shuffled once rather than once per band.
3. Split each group into blocks of bounded size. Each task compares one block plus the pivot, and emits only a spanning
   forest of the similarity graph. This resolves small groups, and large groups of near-duplicates in linear time.
4. Texts in a large group that are still not connected to its pivot are *unmatched* (the ``stray`` column). Most only
   share a passage with the group, and are pruned in linear time because too many of their shingles occur in no other
   member. The rest are compared against every block of the group.

Bucket sizes are not capped, and candidate pairs are never materialized. Only the last comparison can be quadratic, in
the number of texts that consist mostly of their group's shingles without being near-duplicates; it is distributed
across as many tasks as needed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from roadband.llm.arrays import lengths_to_offsets, splitmix64
from roadband.llm.classes import (
    assign_duplicate_classes,
    row_order_key,
    build_spanning_forest,
)
from roadband.llm.darts import compute_signatures
from roadband.llm.frames import (
    add_arrow_columns,
    column,
    digest,
    enrich_from_lookup,
    settle,
)
from roadband.llm.shingles import compute_shingles, weighted_jaccard_matrix
from roadband.operators.components import connected_components
from roadband.operators.skew import lookup_join

# Fixed cost added to each text's shingle count when sizing blocks, which bounds the number of texts per block.
TEXT_OVERHEAD = 500

# Array columns describing a block's shingles, in the order returned by ``_deduplicate_shingles``.
SHINGLE_LIST_COLUMNS = ("hashes", "holders", "counts")


@dataclass(frozen=True)
class LshConfig:
    """Locality-sensitive hashing (LSH) parameters for near-duplicate detection.

    Texts are near-duplicates if their Jaccard similarity, weighted by shingle counts, is at least ``threshold``. With
    25 bands of 5 hashes, a pair with similarity 0.8 collides in at least one band 99.995% of the time.
    ``block_shingles`` is the approximate block size; it only affects memory use and load balancing.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_length: int = 5
    block_shingles: int = 250_000


def find_near_duplicate_classes(
    docs: DataFrame,
    config: LshConfig = LshConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``class_id``, ``class_size`` and ``kept``.

    ``class_id`` is the lowest id in the document's connected component, and that document is the one kept. Null ids
    sort last, and different texts with the same id are ordered by hash. Rows with the same id and text get the same
    result.

    Words are lowercased before comparison. A text shorter than one shingle is treated as a single shingle, and a text
    with no words matches only its exact duplicates. A null text forms its own class. Texts are never truncated. Empty
    input gives an empty result. Other columns are not read.
    """
    classes_df = _compute_duplicate_classes(docs, config, id_column, text_column)
    return classes_df.select(
        col("id").alias(id_column), "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: LshConfig = LshConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep one row, with all its columns, per class of :func:`find_near_duplicate_classes`, even if that row repeats.

    Line-level deduplication strips exactly the content that a near-duplicate shares with its source. To compensate,
    pass the documents from before that step as ``originals``: each document then also inherits the matches of its
    original text. An original is used only if it has the document's id and contains all of its lines.
    """
    kept_df = _compute_duplicate_classes(
        docs, config, id_column, text_column, originals
    ).where("kept")
    kept_keys = settle(
        kept_df.select(
            row_order_key(col("id"), col("content")).alias("key")
        ).distinct(),
        "kept-documents",
    ).rows
    join_key = row_order_key(column(id_column), digest(column(text_column)))
    keyed_df = docs.select(join_key.alias("key"), struct("*").alias("row")).repartition(
        "key"
    )
    return (
        keyed_df.join(kept_keys.hint("shuffle_hash"), "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _compute_duplicate_classes(
    docs: DataFrame,
    config: LshConfig,
    id_column: str,
    text_column: str,
    originals: DataFrame | None = None,
) -> DataFrame:
    text = column(text_column).cast("string")
    base_cols = (
        column(id_column).alias("id"),
        digest(text).alias("content"),
        text.alias("text"),
    )
    texts = docs.select(*base_cols, lit(None).cast("binary").alias("remainder"))
    is_current = isnull("remainder")
    if originals is not None:
        texts = texts.unionByName(
            _find_shortened_originals(originals.select(*base_cols), texts)
        )
    sketches = settle(_add_minhash_bands(texts, config).drop("text"), "sketches").rows
    row_key = row_order_key(col("id"), col("content"))
    sketch_aggs = F.min(row_key).alias("first"), *(
        first(name).alias(name) for name in ("shingles", "bands")
    )
    current_aggs = F.min(when(is_current, row_key)).alias("first_current"), count_if(
        is_current
    ).alias("copies")
    doc_hash = F.min(xxhash64(coalesce("remainder", "content"))).alias("document")
    unique_texts = (
        sketches.where("content IS NOT NULL")
        .groupBy("content")
        .agg(*sketch_aggs, *current_aggs, doc_hash)
    )
    unique_texts = settle(unique_texts, "contents").rows

    members = _attach_texts(_build_candidate_groups(unique_texts, config), texts)
    links = settle(
        _find_similarity_edges(_build_pivot_tiles(members), config), "links"
    ).rows
    if not (large_groups := members.where("blocks > 1")).isEmpty():
        candidates = _prune_low_overlap_members(
            _find_groups_with_unmatched(large_groups, links), config
        )
        links = links.unionByName(
            _find_similarity_edges(_build_unmatched_tiles(candidates, config), config)
        )
    if originals is not None:
        links = links.union(sketches.where(~is_current).select("content", "remainder"))
    copy_counts = unique_texts.selectExpr("content", "first_current AS first", "copies")
    return assign_duplicate_classes(
        sketches.where(is_current).select("id", "content"), copy_counts, links
    )


def _find_shortened_originals(originals: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the originals that have since had lines removed, with the current text's digest as ``remainder``."""
    line_hashes = transform(split("text", "\n"), lambda line: xxhash64(line))
    current_df = texts.groupBy("id").agg(
        F.max(struct("content", line_hashes.alias("lines"))).alias("remainder")
    )
    changed_df = originals.join(current_df.hint("shuffle_hash"), "id").where(
        "content != remainder.content"
    )
    shortened_df = changed_df.where(
        size(array_except("remainder.lines", line_hashes)) == 0
    )
    return settle(
        shortened_df.withColumn("remainder", col("remainder.content")), "originals"
    ).rows


def _add_minhash_bands(texts: DataFrame, config: LshConfig) -> DataFrame:
    def compute_band_keys(batch: pa.Array) -> tuple[np.ndarray, pa.Array]:
        shingles = compute_shingles(batch, config.shingle_words)
        signatures = compute_signatures(*shingles, config.bands * config.band_length)
        band_keys = np.tile(np.arange(config.bands, dtype=np.uint64), len(batch))
        for minhashes in signatures.reshape(-1, config.band_length).T:
            band_keys = splitmix64(band_keys) ^ minhashes
        return shingles.totals(), pa.FixedSizeListArray.from_arrays(
            pa.array(band_keys.view(np.int64)), config.bands
        )

    return add_arrow_columns(
        texts,
        coalesce("text", lit("")),
        compute_band_keys,
        "shingles bigint, bands array<bigint>",
    )


def _build_candidate_groups(unique_texts: DataFrame, config: LshConfig) -> DataFrame:
    """Return the members of each ``pivot``'s group, including the pivot, with the group's number of ``blocks``."""
    bands_df = unique_texts.where("shingles > 0").select(
        "first", "document", "shingles", explode("bands").alias("key")
    )
    # Nearly all buckets hold a single text, or versions of one document that are linked anyway. Filter them out by hash.
    bucket_size = when(F.min("document") < F.max("document"), count("*")).alias("count")
    shared_buckets = settle(
        bands_df.groupBy("key").agg(bucket_size).dropna(), "shared-bands"
    )
    collisions_df = lookup_join(
        bands_df.drop("document"),
        shared_buckets.rows,
        ["key"],
        lookup_size=shared_buckets.size,
    )
    scored_df = settle(
        collisions_df.withColumn(
            "count", F.sum("count").over(Window.partitionBy("first"))
        ),
        "buckets",
    ).rows
    pivot = F.max(struct("count", "first.content"))["content"].alias("pivot")
    pivots = settle(scored_df.groupBy("key").agg(pivot), "pivots")
    with_pivot_df = lookup_join(
        scored_df, pivots.rows, ["key"], lookup_size=pivots.size
    )
    members = settle(with_pivot_df.drop("key", "count").distinct(), "groups")
    block_counts = settle(
        members.rows.groupBy("pivot").agg(
            _required_block_count(lit(True), config).alias("blocks")
        ),
        "group-sizes",
    )
    return lookup_join(
        members.rows, block_counts.rows, ["pivot"], lookup_size=block_counts.size
    )


def _attach_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    keyed_df = texts.select(
        row_order_key(col("id"), col("content")).alias("first"), "content", "text"
    )
    joined_df = keyed_df.join(members.hint("shuffle_hash"), "first").dropDuplicates(
        ["first", "pivot"]
    )
    return settle(joined_df.drop("first"), "group-texts").rows


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    block_ids = when(col("content") == col("pivot"), _all_block_ids()).otherwise(
        array(_block_id())
    )
    return members.select(explode(block_ids).alias("block"), "*").withColumn(
        "tile", struct("pivot", "block")
    )


def _find_groups_with_unmatched(members: DataFrame, links: DataFrame) -> DataFrame:
    components = settle(
        connected_components(links).toDF("key", "component"), "first-components"
    )
    with_component = enrich_from_lookup(
        members, col("content"), components, lambda match: {"own": match["component"]}
    )
    with_pivot_component = enrich_from_lookup(
        with_component,
        col("pivot"),
        components,
        lambda match: {"home": match["component"]},
    )
    is_unmatched = coalesce("own", "content") != coalesce("home", "pivot")
    flagged_df = with_pivot_component.select(
        "pivot", "content", "shingles", "blocks", "text", is_unmatched.alias("stray")
    )
    flagged_df = settle(flagged_df, "strays").rows
    unresolved_groups = settle(
        flagged_df.where("stray").select("pivot").distinct(), "open-groups"
    )
    return lookup_join(
        flagged_df,
        unresolved_groups.rows,
        ["pivot"],
        "left_semi",
        unresolved_groups.size,
    )


def _prune_low_overlap_members(members: DataFrame, config: LshConfig) -> DataFrame:
    """Drop members that cannot reach the similarity threshold.

    The fraction of a text's shingles that also occur in other members is an upper bound on its similarity to any one.
    """
    keyed_df = members.withColumn("member", xxhash64("pivot", "content"))
    overlap_df = keyed_df.drop("blocks").join(
        _count_unshared_shingles(_list_block_shingles(keyed_df, config)),
        "member",
        "left",
    )
    shared_count = col("shingles") - coalesce("unshared", lit(0))
    return settle(
        overlap_df.where(shared_count / col("shingles") >= config.threshold),
        "contenders",
    ).rows


def _list_block_shingles(members: DataFrame, config: LshConfig) -> DataFrame:
    """Return each block's distinct shingles as arrays.

    Shingles are hash-partitioned into as many partitions as the group has blocks, so each ``part`` is about the size of
    one block when collected across the group.
    """

    def partition_shingles(block: pa.Table) -> pa.Table:
        offsets, hashes, counts = compute_shingles(
            block["text"].combine_chunks(), config.shingle_words
        )
        deduplicated = _deduplicate_shingles(
            hashes.view(np.int64),
            np.repeat(block["member"].to_numpy(), np.diff(offsets)),
            counts,
        )
        partition_ids = deduplicated[0] % block["blocks"][0].as_py()
        order, (partitions, sizes) = np.argsort(partition_ids), np.unique(
            partition_ids, return_counts=True
        )
        list_arrays = (
            pa.ListArray.from_arrays(lengths_to_offsets(sizes), values[order])
            for values in deduplicated
        )
        return pa.table(
            [pa.repeat(block["pivot"][0], len(partitions)), partitions, *list_arrays],
            ["pivot", "part", *SHINGLE_LIST_COLUMNS],
        )

    blocks = members.select(
        "pivot", _block_id().alias("block"), "blocks", "member", "text"
    ).groupBy("pivot", "block")
    list_schema = ", ".join(f"{name} array<bigint>" for name in SHINGLE_LIST_COLUMNS)
    return blocks.applyInArrow(
        partition_shingles, f"pivot binary, part bigint, {list_schema}"
    )


def _count_unshared_shingles(block_shingles: DataFrame) -> DataFrame:
    """Count each ``member``'s shingles that occur in no other text of its group. Members with none are omitted."""

    def count_unshared(partition: pa.Table) -> pa.Table:
        _, member_ids, counts = _deduplicate_shingles(
            *(
                partition[name].combine_chunks().flatten().to_numpy()
                for name in SHINGLE_LIST_COLUMNS
            )
        )
        unshared = pa.table({"member": member_ids, "counts": counts}).filter(counts > 0)
        return unshared.group_by("member", use_threads=False).aggregate(
            [("counts", "sum")]
        )

    partial_counts = block_shingles.groupBy("pivot", "part").applyInArrow(
        count_unshared, "member bigint, counts_sum bigint"
    )
    return partial_counts.groupBy("member").agg(F.sum("counts_sum").alias("unshared"))


def _deduplicate_shingles(
    hashes: np.ndarray, member_ids: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each distinct shingle hash, one member containing it, and its count (0 if several members contain it)."""
    unique_hashes, first_indices, occurrences = np.unique(
        hashes, return_index=True, return_counts=True
    )
    return (
        unique_hashes,
        member_ids[first_indices],
        np.where(occurrences == 1, counts[first_indices], 0),
    )


def _build_unmatched_tiles(members: DataFrame, config: LshConfig) -> DataFrame:
    """Build one comparison tile for each pairing of a block of unmatched texts with a block of their group."""
    block_counts = members.groupBy("pivot").agg(
        _required_block_count(lit(True), config).alias("blocks"),
        _required_block_count(col("stray"), config).alias("stray_blocks"),
    )
    unresolved_groups = settle(block_counts.where("stray_blocks > 0"), "stray-blocks")
    unresolved_df = lookup_join(
        members, unresolved_groups.rows, ["pivot"], lookup_size=unresolved_groups.size
    )

    def build_tile_key(unmatched_block: Column, block: Column) -> Column:
        return struct(
            "pivot", unmatched_block.alias("stray_block"), block.alias("block")
        )

    member_tiles = transform(
        _all_block_ids("stray_blocks"),
        lambda block_id: build_tile_key(block_id, _block_id()),
    )
    unmatched_tiles = transform(
        _all_block_ids(),
        lambda block_id: build_tile_key(_block_id("stray_blocks"), block_id),
    )
    tiles = when(col("stray"), array_union(member_tiles, unmatched_tiles)).otherwise(
        member_tiles
    )
    return unresolved_df.withColumn("tile", explode(tiles))


def _required_block_count(condition: Column, config: LshConfig) -> Column:
    return ceil(
        F.sum(when(condition, col("shingles") + TEXT_OVERHEAD)) / config.block_shingles
    )


def _block_id(block_count_column: str = "blocks") -> Column:
    return pmod(xxhash64("content"), col(block_count_column))


def _all_block_ids(block_count_column: str = "blocks") -> Column:
    return sequence(lit(0).cast("bigint"), col(block_count_column) - 1)


def _find_similarity_edges(tiles: DataFrame, config: LshConfig) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        is_similar = (
            weighted_jaccard_matrix(
                compute_shingles(tile["text"].combine_chunks(), config.shingle_words)
            )
            >= config.threshold
        )
        src, dst = build_spanning_forest(len(tile), *np.nonzero(np.triu(is_similar)))
        return pa.table(
            {"a": tile["content"].take(src), "b": tile["content"].take(dst)}
        )

    return (
        tiles.select("tile", "content", "text")
        .groupBy("tile")
        .applyInArrow(find_tile_edges, "a binary, b binary")
    )
