"""Corpus-wide line deduplication, removing lines that match an earlier line exactly or within one character edit.

Two lines are within one edit if and only if they share a *deletion variant*: the text left and right of a gap at which
zero or one characters were deleted (Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries", 2007).
Because a variant's key includes the gap position, all lines with the same key are within one edit of each other. Each
is therefore compared only with the earliest of them, which avoids enumerating all pairs.

A line of n characters has 2n + 1 variants, far too many to shuffle for a whole corpus, so they are generated coarse to
fine. All variants whose gap lies in a given *window* of the line share the same context, the text around that window.
If no other line has that context, none of them can match, and the window is pruned without being expanded. The windows
are first halves, then blocks of about the square root of that length, then single gaps. Pruning never loses a match.

Only built-in DataFrame functions are used. Texts are shuffled by document, never by line.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_size,
    array_sort,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    posexplode,
    sequence,
    shiftright,
    split,
    sqrt,
    struct,
    substr,
    transform,
    trim,
    when,
    xxhash64,
)

from roadband.llm.frames import column, extend, enrich_from_lookup, settle
from roadband.operators.skew import lookup_join

# The coarsest windows of a line, as (number of characters deleted, which half contains the gap).
HALF_VARIANTS = [(deleted, half) for deleted in (0, 1) for half in (0, 1)]


def deduplicate_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_chars: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove from each text the lines within ``max_edits`` (0 or 1) character edits of any earlier line.

    Lines are split on ``\\n`` and ordered by document id, then by line number. An earlier line counts even if it is
    itself removed. Exact duplicates are removed at any length. Fuzzy matching applies only between lines of at least
    ``min_chars`` characters after trimming spaces, since one character can turn a shorter line into a different word.
    Blank (empty or whitespace-only) lines are always kept. Adds ``n_lines``, ``n_removed``, and ``emptied``, which is
    true if lines were removed and no non-blank lines remain.

    A null text stays null and has no lines. Null ids sort last. Distinct texts with the same id are ordered by hash,
    and rows with the same id and text are treated as one document and get the same result. Texts and lines are never
    truncated for comparison. Empty input produces empty output. Existing columns with the same names as the added ones
    are overwritten.
    """
    if max_edits not in (0, 1) or min_chars < 2:
        raise ValueError("max_edits must be 0 or 1, and min_chars at least 2")
    doc_id = column(id_column)
    text = column(text_column).cast("string")
    document_key = struct(
        doc_id.isNull().alias("no_id"), doc_id.alias("id"), xxhash64(text).alias("hash")
    )
    texts_df = docs.select(document_key.alias("document"), text.alias("text"))

    def is_non_blank(line: Column) -> Column:
        return line.rlike(r"(?U)\S")

    lines_df = texts_df.select(
        "document", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    first_occurrences_df = _find_first_occurrences(
        lines_df.where(is_non_blank(col("line"))), min_chars
    )
    retained_df = first_occurrences_df.select("place")
    if max_edits:
        retained_df = retained_df.join(
            _find_near_duplicate_lines(
                _find_candidates(first_occurrences_df, texts_df)
            ),
            "place",
            "left_anti",
        )
    by_document = retained_df.groupBy(col("place.document").alias("key"))
    line_numbers_df = by_document.agg(collect_list("place.line_no").alias("numbers"))

    def build_output_columns(value: Column) -> dict[str, Column]:
        lines = value["lines"]
        retained_indices = value["content"]
        blank_indices = array_compact(
            transform(lines, lambda line, index: when(~is_non_blank(line), index))
        )
        n_lines = coalesce(array_size(lines), lit(0)).cast("bigint")
        n_removed = coalesce(
            n_lines - array_size(blank_indices) - array_size(retained_indices), lit(0)
        )
        output_lines = transform(
            array_sort(concat(blank_indices, retained_indices)),
            lambda index: lines[index],
        )
        return {
            text_column: array_join(output_lines, "\n"),
            "n_lines": n_lines,
            "n_removed": n_removed,
            "emptied": (n_removed > 0) & (array_size(retained_indices) == 0),
        }

    def pack_lines_and_indices(match: Column) -> dict[str, Column]:
        retained_indices = coalesce(match["numbers"], array().cast("array<int>"))
        return {
            text_column: struct(
                split(text, "\n").alias("lines"), retained_indices.alias("content")
            )
        }

    return extend(
        enrich_from_lookup(docs, document_key, line_numbers_df, pack_lines_and_indices),
        column(text_column),
        build_output_columns,
    )


def _find_first_occurrences(lines_df: DataFrame, min_chars: int) -> DataFrame:
    """Return each distinct line's earliest ``place`` and the keys of its ``halves``, null if too short to fuzzy match."""
    line = col("line")
    half_keys = array(
        *(
            _context_hash(lit(0), line, *_half_bounds(lit(deleted), lit(half)))
            for deleted, half in HALF_VARIANTS
        )
    )
    half_keys = when(length(trim(line)) >= min_chars, half_keys)
    first_occurrence = F.min(
        struct(struct("document", "line_no").alias("place"), half_keys.alias("halves"))
    )
    with_length_df = lines_df.withColumn("length", length(line))
    distinct_df = with_length_df.groupBy(xxhash64(line), xxhash64("length", line)).agg(
        first_occurrence.alias("first")
    )
    return settle(distinct_df.select("first.*"), "first-lines").rows


def _find_candidates(first_occurrences_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Return the half-line windows whose context is shared with another line, joined with the text of their ``line``."""
    halves_df = first_occurrences_df.select(
        "place", posexplode("halves").alias("slot", "key")
    )
    shared_df = _filter_shared_windows(
        halves_df.withColumn("deleted", shiftright("slot", 1))
    )
    halves_by_document_df = shared_df.groupBy("place.document").agg(
        collect_list(struct(*shared_df.columns)).alias("halves")
    )
    joined_df = texts_df.join(halves_by_document_df.hint("shuffle_hash"), "document")
    split_df = extend(joined_df, split("text", "\n"), lambda lines: {"text": lines})
    candidates_df = split_df.select(inline("halves"), "text").withColumn(
        "line", col("text")[col("place.line_no")]
    )
    return settle(
        candidates_df.drop("text").dropDuplicates(["place", "slot"]), "suspect-lines"
    ).rows


def _find_near_duplicate_lines(candidates_df: DataFrame) -> DataFrame:
    """Return the ``place`` of every line that is one edit away from an earlier line."""
    _, first_gap, last_gap = _half_bounds(col("deleted"), col("slot") % 2)
    halves_df = candidates_df.withColumn("length", length("line"))
    halves_df = halves_df.select(
        "place",
        "deleted",
        "key",
        _window_text(col("line"), first_gap, last_gap).alias("window"),
    )
    blocks_df = settle(
        _split_windows(halves_df, ceil(sqrt(col("gaps"))).cast("int")), "line-blocks"
    ).rows
    variants_df = _split_windows(_filter_shared_windows(blocks_df), lit(1))

    # Lines with the same key differ in only one character, so the alphabet size bounds the size of each partition.
    matched_df = variants_df.select(
        "place", F.min("place").over(Window.partitionBy("key")).alias("earlier")
    )
    candidate_pairs_df = matched_df.where(col("place") != col("earlier")).distinct()
    lines_df = candidates_df.select("place", "line").dropDuplicates(["place"])
    line_pairs_df = candidate_pairs_df.join(lines_df, "place").join(
        lines_df.toDF("earlier", "earlier_line"), "earlier"
    )
    return line_pairs_df.where(
        is_within_one_edit(col("line"), col("earlier_line"))
    ).select("place")


def is_within_one_edit(left: Column, right: Column) -> Column:
    """Check whether two strings are within one edit, that is, whether they match after their first difference.

    The first difference is found by binary search, since ``levenshtein`` takes quadratic time even with a threshold.
    """
    max_length = greatest(length(left), length(right))
    bits = sequence(floor(log2(max_length + 1)).cast("int"), lit(0))

    def extend_prefix(prefix_length: Column, bit: Column) -> Column:
        next_length = prefix_length + call_function("shiftleft", lit(1), bit)
        return when(
            F.left(left, next_length) == F.left(right, next_length), next_length
        ).otherwise(prefix_length)

    def suffixes_match(prefix_length: Column) -> Column:
        suffix_length = max_length - prefix_length - 1
        return F.right(left, suffix_length) == F.right(right, suffix_length)

    return (F.abs(length(left) - length(right)) <= 1) & aggregate(
        bits, lit(0), extend_prefix, suffixes_match
    )


def _filter_shared_windows(windows_df: DataFrame) -> DataFrame:
    """Keep windows whose key is shared with another line. Distinct lines match only if at least one has a deletion."""
    key_counts_df = windows_df.groupBy("key").agg(
        count("*").alias("lines"), F.max("deleted").alias("deleted")
    )
    shared_keys = settle(
        key_counts_df.where("lines > 1 AND deleted = 1").select("key"), "shared-keys"
    )
    return lookup_join(
        windows_df, shared_keys.rows, ["key"], "left_semi", shared_keys.size
    )


def _split_windows(windows_df: DataFrame, width: Column) -> DataFrame:
    """Split each window into subwindows of ``width`` gaps. At width 1, the key identifies a single deletion variant."""
    sized_df = windows_df.withColumn(
        "gaps", length("window") - col("deleted") + 1
    ).withColumn("width", width)
    variant_length = col("gaps") - 1
    window = col("window")
    subwindows_df = sized_df.withColumn(
        "first", explode(sequence(lit(0), variant_length, "width"))
    )
    first_gap = col("first")
    last_gap = least(first_gap + col("width") - 1, variant_length)
    key = _context_hash(col("key"), window, variant_length, first_gap, last_gap)
    return subwindows_df.select(
        "place",
        "deleted",
        key.alias("key"),
        _window_text(window, first_gap, last_gap).alias("window"),
    )


def _half_bounds(deleted: Column, half: Column) -> tuple[Column, Column, Column]:
    """Return the length of a line's deletion variants, and the first and last gap of the given half."""
    variant_length = col("length") - deleted
    width = shiftright(variant_length, 1) + 1
    return variant_length, half * width, least((half + 1) * width - 1, variant_length)


def _context_hash(
    parent_key: Column,
    text: Column,
    variant_length: Column,
    first_gap: Column,
    last_gap: Column,
) -> Column:
    return xxhash64(
        parent_key,
        variant_length,
        first_gap,
        F.left(text, first_gap),
        F.right(text, variant_length - last_gap),
    )


def _window_text(text: Column, first_gap: Column, last_gap: Column) -> Column:
    return substr(text, first_gap + 1, last_gap - first_gap + col("deleted"))
