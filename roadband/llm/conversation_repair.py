"""Repair chat transcripts so that user and assistant turns alternate, with an audit trail of every edit.

Faults are detected with DataFrame functions. The minimum-cost edit search receives only a two-character code per row,
and the resulting plan is applied to the text inside the JVM.

A conversation too long for one task is range-partitioned and split into segments. Each segment is solved for every
possible entry state, a pass over those small transition tables selects the boundary states, and each segment is then
repaired independently. The result is identical to repairing the conversation without splitting it.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    expr,
    get,
    left,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_replace,
    row_number,
    sha2,
    size,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadband.llm import conversation_edits as edits
from roadband.llm.frames import add_arrow_columns, column, digest, settle
from roadband.operators.skew import lookup_join

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
SENTENCE_END_PATTERN = r"[.!?][\x20\x09-\x0D]*+\z"
INVALID_ROLE_PAIR_PATTERN = r"(?!su|ua|au).(?=.)"

FAULT_CODES = {
    "blank": edits.BLANK,
    "duplicate": edits.DUPLICATE,
    "truncated": edits.TRUNCATED,
}

REPAIR_PLAN_SCHEMA = (
    "cost bigint, audit string, sources array<int>, roles array<string>"
)
SEGMENT_TRANSITION_SCHEMA = (
    "crossings array<struct<entry: string, exit: string, cost: bigint, rank: int>>"
)


@dataclass(frozen=True)
class RepairResult:
    """Repaired segments of single-segment conversations (``whole``) and multi-segment ones (``split``, if any)."""

    whole: DataFrame
    split: DataFrame | None
    id_column: str

    def turns(self) -> DataFrame:
        """Return one row per repaired turn: id, 0-based ``turn``, ``role``, ``text``, ``edit``, ``original_turn``."""
        segment_dfs = [self.whole.withColumn("before", lit(0).cast("bigint"))]
        if self.split is not None:
            lengths_df = self.split.select(
                "key", "segment", size("repaired").alias("length")
            )
            turn_offset = F.sum("length").over(
                Window.partitionBy("key").orderBy("segment")
            ) - col("length")
            segment_dfs.append(
                self.split.join(
                    lengths_df.select("segment", turn_offset.alias("before")), "segment"
                )
            )
        exploded_df = reduce(DataFrame.unionByName, segment_dfs).select(
            "key", "before", posexplode("repaired")
        )
        return exploded_df.select(
            col("key.id").alias(self.id_column),
            expr("before + pos").alias("turn"),
            "col.*",
        )

    def report(self) -> DataFrame:
        """Return one row per conversation: its id, its fault counts, and the ``cost`` and ``audit`` of its repair.

        ``gaps`` counts the missing turn numbers between the minimum and maximum, and is null if it overflows a long.
        ``blank``, ``duplicate`` and ``truncated`` count rows by their first fault, and ``illegal`` counts adjacent rows
        with an invalid role transition. ``repaired_sha256`` is the hash of the repaired ``role:text`` lines.

        Single-segment conversations are summarized inside the JVM without a shuffle. The hash must be computed
        sequentially, so the segments of a split conversation are streamed through a single task, one at a time.
        """
        whole_df = _summarize_segments(self.whole).withColumn(
            "repaired_sha256", sha2("transcript", 256)
        )
        summary_df = whole_df.drop("segment", "transcript")
        if self.split is not None:
            sorted_df = (
                _summarize_segments(self.split)
                .repartition("id")
                .sortWithinPartitions("id", "segment")
            )
            summary_df = summary_df.unionByName(
                _merge_segment_summaries(sorted_df, summary_df.schema)
            )
        gap_count = (
            col("last_turn").cast("decimal(20)") - col("first_turn") + 1 - col("turns")
        )
        role_initials = regexp_replace("codes", "(.).", "$1")
        return summary_df.select(
            col("id").alias(self.id_column),
            coalesce(gap_count, lit(0)).try_cast("bigint").alias("gaps"),
            *(
                regexp_count("codes", lit(code)).cast("bigint").alias(name)
                for name, code in FAULT_CODES.items()
            ),
            regexp_count(role_initials, lit(INVALID_ROLE_PAIR_PATTERN))
            .cast("bigint")
            .alias("illegal"),
            "cost",
            "audit",
            "repaired_sha256",
        )


def repair_conversations(
    turns_df: DataFrame,
    segment_rows: int = 1000,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> RepairResult:
    """Repair each conversation at minimum cost into user-assistant pairs after an optional system turn, or no turns.

    Roles are identified by their first letter. A row is *blank* if it contains only ASCII whitespace, otherwise a
    *duplicate* if an earlier row has the same role and text, otherwise *truncated* unless it ends in ``.``, ``!`` or
    ``?``. Keeping a row (``K``) is free, reassigning its role (``R``) or inserting an empty turn (``I``) costs 2, and
    deleting it (``D``) costs 3. Blank and duplicate rows are always deleted, and retaining a truncated row adds 1.
    Ties are broken by choosing the lexicographically smallest edit string.

    Rows are ordered by turn, role and text, with nulls first, so a repeated row follows its original and is marked as
    a duplicate. Null text is blank, a null role is always invalid, and rows with a null id form one conversation. Text
    is never truncated, regardless of length. Empty input gives empty results. Other columns are ignored, so their names
    cannot collide. No task holds more than ``segment_rows`` rows of a conversation, and this setting does not affect
    the result.
    """
    if segment_rows < 1:
        raise ValueError("a segment needs at least one row")
    df = turns_df.select(
        struct(column(id_column).alias("id")).alias("key"),
        column(turn_column).cast("bigint").alias("turn"),
        column(role_column).cast("string").alias("role"),
        column(text_column).cast("string").alias("text"),
    )
    counts_df = df.groupBy("key.id").count()
    long_keys = settle(
        counts_df.where(col("count") > segment_rows).select(struct("id").alias("key")),
        "long-ids",
    )

    split_df = None
    if long_keys.size:
        split_df = _repair_segments(
            _add_boundary_states(
                _cut(
                    lookup_join(
                        df, long_keys.rows, ["key"], "left_semi", long_keys.size
                    ),
                    segment_rows,
                )
            )
        )
        df = lookup_join(df, long_keys.rows, ["key"], "left_anti", long_keys.size)
    return RepairResult(
        _repair_segments(_build_single_segments(df)), split_df, id_column
    )


def _build_single_segments(df: DataFrame) -> DataFrame:
    """Build one segment per conversation, using a single shuffle."""
    row_num = row_number().over(
        Window.partitionBy("key", "role", "text").orderBy("turn")
    )
    flagged_df = df.repartition("key").withColumn("is_duplicate", row_num > 1)
    segment_cols = {
        "segment": lit(0).cast("bigint"),
        "entry": lit(edits.START),
        "exit": lit(edits.DONE),
    }
    return _build_segments(flagged_df, ["key"]).withColumns(segment_cols)


def _cut(df: DataFrame, segment_rows: int) -> DataFrame:
    """Split conversations into bounded-length segments, each identified by the global position of its first row."""
    # Salt the rows first so that a large group of identical rows can span several range partitions.
    salted_df = settle(
        df.withColumn("salt", monotonically_increasing_id()), "long-conversations"
    ).rows
    sorted_df = salted_df.orderBy(*salted_df.columns).select(
        *df.columns, monotonically_increasing_id().alias("position")
    )
    sorted_df = settle(sorted_df, "ordered-turns").rows

    first_seen_df = sorted_df.groupBy("key", "role", digest(col("text"))).agg(
        F.min("position").alias("position")
    )
    flagged_df = sorted_df.join(
        first_seen_df.select("position", lit(False).alias("is_duplicate")),
        "position",
        "left",
    )
    flagged_df = flagged_df.fillna(True, "is_duplicate").withColumn(
        "stretch", expr(f"position DIV {segment_rows}")
    )
    segments_df = _build_segments(
        flagged_df, ["key", "stretch"], F.min("position").alias("segment")
    )
    return settle(segments_df.drop("stretch"), "segments").rows


def _build_segments(
    flagged_df: DataFrame, group_cols: list[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate each group into a sorted ``rows`` array and a ``codes`` string of role initials and fault codes."""
    text = coalesce("text", lit(""))
    role_initial = left("role", lit(1))
    role_code = when(
        role_initial.isin(edits.SYSTEM, edits.USER, edits.ASSISTANT), role_initial
    ).otherwise(edits.OTHER)
    fault_code = (
        when(~text.rlike(NON_WHITESPACE_PATTERN), edits.BLANK)
        .when(col("is_duplicate"), edits.DUPLICATE)
        .when(~text.rlike(SENTENCE_END_PATTERN), edits.TRUNCATED)
        .otherwise(edits.SOUND)
    )
    row = struct(
        "turn",
        "role",
        "text",
        "is_duplicate",
        concat(role_code, fault_code).alias("code"),
    )
    segments_df = (
        flagged_df.withColumn("row", row)
        .groupBy(group_cols)
        .agg(expr("sort_array(collect_list(row)) AS rows"), *extra_aggs)
    )
    return segments_df.withColumn("codes", array_join("rows.code", ""))


def _add_boundary_states(segments_df: DataFrame) -> DataFrame:
    """Add each segment's entry and exit states from the minimum-cost repair of the whole conversation."""

    def compute_transitions(codes: pa.Array) -> list[list]:
        return [[edits.crossings(segment) for segment in codes.to_pylist()]]

    def select_states(table: pa.Table) -> pa.Table:
        table = table.sort_by("segment")
        exit_states = edits.find_exit_states(
            [
                [edits.SegmentTransition(**t) for t in transitions.as_py()]
                for transitions in table["crossings"]
            ]
        )
        return pa.table(
            {
                "segment": table["segment"],
                "entry": [edits.START, *exit_states[:-1]],
                "exit": exit_states,
            }
        )

    transitions_df = add_arrow_columns(
        segments_df.drop("rows"),
        col("codes"),
        compute_transitions,
        SEGMENT_TRANSITION_SCHEMA,
    ).drop("codes")
    states_df = transitions_df.groupBy("key").applyInArrow(
        select_states, "segment bigint, entry string, exit string"
    )
    return segments_df.join(states_df, "segment")


def _repair_segments(segments_df: DataFrame) -> DataFrame:
    """Compute each segment's ``cost``, ``audit`` and ``repaired`` turns.

    Segments in a batch that have the same boundary states and codes are planned only once.
    """

    def compute_plans(plan_keys: pa.Array) -> list[tuple]:
        keys = plan_keys.to_pylist()
        plans = {key: edits.plan(key[2:], *key[:2]) for key in set(keys)}
        return list(zip(*map(plans.get, keys)))

    def build_turn(source_idx: Column, new_role: Column) -> Column:
        row = get("rows", source_idx)
        edit = (
            when(source_idx.isNull(), edits.INSERT)
            .when(new_role.isNull(), edits.KEEP)
            .otherwise(edits.REROLE)
        )
        return struct(
            coalesce(new_role, row["role"]).alias("role"),
            coalesce(row["text"], lit("")).alias("text"),
            edit.alias("edit"),
            row["turn"].alias("original_turn"),
        )

    planned_df = add_arrow_columns(
        segments_df, concat("entry", "exit", "codes"), compute_plans, REPAIR_PLAN_SCHEMA
    )
    repaired = zip_with("sources", "roles", build_turn).alias("repaired")
    return planned_df.select(
        "key",
        "segment",
        "codes",
        "cost",
        "audit",
        repaired,
        col("rows.turn").alias("numbers"),
    )


def _summarize_segments(segments_df: DataFrame) -> DataFrame:
    """Compute the per-segment fields for the report. ``turns`` is the count of distinct turn numbers."""
    lines = transform(
        "repaired", lambda turn: concat(turn["role"], lit(":"), turn["text"])
    )
    return segments_df.select(
        "key.id",
        "segment",
        "codes",
        "cost",
        "audit",
        array_min("numbers").alias("first_turn"),
        array_max("numbers").alias("last_turn"),
        size(array_distinct(array_compact("numbers"))).cast("bigint").alias("turns"),
        array_join(lines, "\n").cast("binary").alias("transcript"),
    )


def _merge_segment_summaries(summaries_df: DataFrame, schema: StructType) -> DataFrame:
    """Merge the consecutive segment summaries of each conversation into one row."""
    arrow_schema = to_arrow_schema(schema)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for key, group in groupby(rows, itemgetter("id")):
            yield pa.RecordBatch.from_pylist(
                [{"id": key, **_merge_segments(group)}], arrow_schema
            )

    return summaries_df.mapInArrow(merge_partition, schema)


def _merge_segments(segments: Iterable[dict]) -> dict:
    codes = []
    audits = []
    cost = 0
    hasher = hashlib.sha256()
    separator = b""
    first_turn, last_turn, turn_count = None, None, 0
    for segment in segments:
        codes.append(segment["codes"])
        audits.append(segment["audit"])
        cost += segment["cost"]
        if segment["turns"]:
            # Rows with the same turn number can span a segment boundary, so avoid counting that turn twice.
            turn_count += segment["turns"] - (segment["first_turn"] == last_turn)
            first_turn = segment["first_turn"] if first_turn is None else first_turn
            last_turn = segment["last_turn"]
        if segment["transcript"]:
            hasher.update(separator + segment["transcript"])
            separator = b"\n"
    summary = {
        "codes": "".join(codes),
        "cost": cost,
        "audit": "".join(audits),
        "repaired_sha256": hasher.hexdigest(),
    }
    return summary | {
        "first_turn": first_turn,
        "last_turn": last_turn,
        "turns": turn_count,
    }
