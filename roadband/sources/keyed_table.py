"""Primary-key tables on plain Parquet with last-write-wins semantics.

Each write appends one partition, ``batches/turn=T/writer=W/batch_no=N``. The *turn* is a writer epoch, incremented
whenever a different writer takes over. Writes to a key are ordered by turn, then by position in the writer's own log.
Reads deduplicate by key and return the latest row (merge-on-read).

Compaction runs as a separate job. It writes a snapshot of the current rows to ``compacted/``, bucketed and sorted by
key, which supersedes all earlier data. Writers, readers and a single compaction can run concurrently.
"""

import re
import threading
import uuid
from dataclasses import dataclass
from functools import cached_property
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from roadband.operators.latest import latest_per_key
from roadband.sources import catalog
from roadband.sources.folders import Location

ORIGIN_SCHEMA = "turn bigint, writer string"

# Name prefix for anonymous writers, which write a single batch.
ANONYMOUS_WRITER_PREFIX = "once-"

# Metadata file in which compaction records the last batch number of each named writer.
LAST_BATCHES_FILE = "_last-batches.json"

BUCKET_BYTES, MAX_BUCKETS = 64 << 20, 100_000

# Lookups of up to this many keys add an IN filter, which enables bucket pruning and Parquet page skipping.
SMALL_KEY_SET_LIMIT = 500

# Serializes catalog updates so that writers in one process cannot overwrite newer table state with stale state.
_CATALOG_LOCK = threading.Lock()


def write_order_expr(position: str) -> str:
    """Return the SQL expression that orders a table's writes. Rows with a null position predate all numbered writes."""
    return f"struct({position} IS NOT NULL, turn, {position})"


@dataclass(frozen=True)
class TableLayout:
    """A keyed table's schema, its non-null primary key, and the position column that orders a writer's writes."""

    name: str
    schema: str
    key: tuple[str, ...]
    position: str

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names


@dataclass(frozen=True)
class CompactionReport:
    """Input file counts before and after compaction. ``expirable`` lists superseded directories not yet deleted."""

    files_before: int
    files_after: int
    expirable: list[str]


class _Batch(NamedTuple):
    turn: int
    batch_no: int
    writer: str

    @property
    def folder(self) -> str:
        return f"turn={self.turn}/writer={self.writer}/batch_no={self.batch_no}"


class _CompactedSnapshot(NamedTuple):
    """A compacted snapshot of the table up to and including a given batch."""

    turn: int
    batch_no: int
    buckets: int

    @property
    def folder(self) -> str:
        return f"turn-{self.turn}-batch-{self.batch_no}-buckets-{self.buckets}"


class KeyedTable:
    """A merge-on-read table whose upsert cost scales with batch size rather than table size."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout) -> None:
        self.spark = spark
        self.location = Location(spark, path)
        self.layout = layout
        self._key = list(layout.key)
        self._batches, self._compacted = (
            self.location / "batches",
            self.location / "compacted",
        )
        self._last_batch: dict[str, int] = {}

    def create(self) -> "KeyedTable":
        """Create the table if it does not exist. Existing rows are preserved, and a layout mismatch raises an error."""
        self._check_layout(self.location.setting("layout", self.layout.name))
        return self

    def upsert(
        self,
        writes: DataFrame,
        writer: str | None = None,
        batch_no: int = 0,
        *,
        one_per_key: bool = False,
    ) -> None:
        """Upsert entire rows, including nulls, overwriting whatever other writers stored for the same keys.

        A named ``writer`` must use increasing batch numbers, and replaying a batch is a no-op. Within its turn, writes
        may arrive out of order. An anonymous write gets its own turn.
        Set ``one_per_key`` if the keys are guaranteed to be unique, which skips the deduplication shuffle.
        """
        if writer is not None and not re.fullmatch(r"[A-Za-z0-9_-]+", writer):
            raise ValueError(
                f"a writer's name is made of letters, digits, hyphens and underscores, not {writer!r}"
            )
        if writer and writer not in self._last_batch:
            self._last_batch[writer] = self._last_batches(*self._live()).get(writer, -1)
        rows = writes.select(self.layout.columns)
        if not one_per_key:
            rows = self._last_of_turn(rows)
        if writer is None:
            self._append(rows, ANONYMOUS_WRITER_PREFIX + uuid.uuid4().hex, 0)
        elif batch_no > self._last_batch[writer]:
            self._append(rows, writer, batch_no)
            self._last_batch[writer] = batch_no
        else:
            # A stateful stream only commits its state if the batch is evaluated.
            writes.write.format("noop").mode("append").save()
        self._update_catalog()

    def last_turn(self) -> int:
        """Return the 1-based turn of the latest write, or 0 if nothing has been written."""
        return max(
            [
                0,
                *map(int, self._batches.values("turn")),
                *(snapshot.turn for snapshot in self._compactions()),
            ]
        )

    def read(self) -> DataFrame:
        """Return the latest row per key as of this call, with the ``turn`` and ``writer`` that produced it."""
        self._check_layout(self.location.require("table").setting("layout"))
        return self._rows(*self._live())

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for ``keys``, which should be distinct and cheap to evaluate."""
        snapshot, batches = self._live()
        keys = keys.select(self._key)
        delta_df = self._read_batches(batches)
        matched_df = delta_df.join(keys, self._key, "left_semi")
        if snapshot:
            snapshot_df = self.spark.table(self._catalog_name(snapshot))
            key_rows = keys.limit(SMALL_KEY_SET_LIMIT + 1).collect()
            if len(key_rows) <= SMALL_KEY_SET_LIMIT:
                snapshot_df = snapshot_df.where(
                    col(self._key[-1]).isin([key[-1] for key in key_rows])
                )
            matched_df = matched_df.unionByName(
                snapshot_df.join(keys, self._key, "left_semi")
            )
        return self._last_writes(matched_df)

    def compact(self, spare_readers: bool = False) -> CompactionReport:
        """Rewrite the current rows into a few large files that supersede the existing ones.

        Row contents and write order are preserved. The new files become visible only once complete, so an interrupted
        compaction is safe to rerun. New reads never use superseded directories. Those written by this process are
        deleted; ``spare_readers`` defers that until the next compaction so that in-flight queries can finish.
        Directories from earlier runs are not owned by the library, so they are only reported as ``expirable``.
        """
        self._remove_retired()
        snapshot, batches = self._live()
        rows = self._rows(snapshot, batches)
        files_before = len(rows.inputFiles())
        if batches:
            num_buckets = min(
                max(ceil(self._bytes(snapshot, batches) / BUCKET_BYTES), 1), MAX_BUCKETS
            )
            with self._compacted.draft() as staging_dir:
                catalog.write_buckets(rows, staging_dir, self._key, num_buckets)
                (staging_dir / LAST_BATCHES_FILE).write_json(
                    self._last_batches(snapshot, batches)
                )
                staging_dir.publish(
                    self._compacted
                    / _CompactedSnapshot(*batches[-1][:2], num_buckets).folder,
                    temporary=True,
                )
            self._update_catalog()
        expirable = (
            [folder.path for folder in self._retired()]
            if spare_readers
            else self._remove_retired()
        )
        return CompactionReport(files_before, len(self.read().inputFiles()), expirable)

    def register(self, name: str) -> None:
        """Register the current rows as the SQL view ``name``, backed by the partitioned table ``name_batches``.

        Writers and compactions that share the catalog keep both up to date. Register again after any external change.
        """
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name}_batches ({self.layout.schema}, {ORIGIN_SCHEMA}, batch_no bigint)"
            " USING parquet PARTITIONED BY (turn, writer, batch_no) LOCATION :folder",
            {"folder": self._batches.uri()},
        )
        (self.location / f"_view={name}").make_folder()
        self._update_catalog()

    def _append(self, rows: DataFrame, writer: str, batch_no: int) -> None:
        """Append a batch, retrying if its turn ended during the commit, since a compaction may have missed it."""
        while True:
            with self._batches.draft() as staging_dir:
                rows.write.parquet(staging_dir.path)
                # Acquire the turn after staging, so a long load is ordered after a live scorer's concurrent writes.
                batch = _Batch(self._take_turn(writer), batch_no, writer)
                staging_dir.publish(self._batches / batch.folder, temporary=True)
            if self.last_turn() == batch.turn:
                return

    def _take_turn(self, writer: str) -> int:
        """Reuse the current turn if ``writer`` holds it, or acquire a new one. Only one writer can win each turn."""
        while not (
            self._batches / f"turn={(turn := self.last_turn())}/writer={writer}"
        ).exists():
            with self._batches.draft() as staging_dir:
                (staging_dir / f"writer={writer}").make_folder()
                staging_dir.publish(self._batches / f"turn={turn + 1}", temporary=True)
        return turn

    def _last_batches(
        self, snapshot: _CompactedSnapshot | None, batches: list[_Batch]
    ) -> dict[str, int]:
        metadata_file = (
            self._compacted / snapshot.folder / LAST_BATCHES_FILE if snapshot else None
        )
        snapshot_batch_nos = (
            metadata_file.read_json()
            if metadata_file and metadata_file.exists()
            else {}
        )
        return snapshot_batch_nos | {
            batch.writer: batch.batch_no
            for batch in batches
            if not batch.writer.startswith(ANONYMOUS_WRITER_PREFIX)
        }

    def _compactions(self) -> list[_CompactedSnapshot]:
        names = (name for name in self._compacted.names() if name.startswith("turn-"))
        return sorted(
            _CompactedSnapshot(*map(int, name.split("-")[1::2])) for name in names
        )

    def _batches_from(self, first_turn: int) -> list[_Batch]:
        return sorted(
            _Batch(int(turn), int(batch_no), writer)
            for turn in self._batches.values("turn")
            if int(turn) >= first_turn
            for writer in (self._batches / f"turn={turn}").values("writer")
            for batch_no in (self._batches / f"turn={turn}/writer={writer}").values(
                "batch_no"
            )
        )

    def _live(self) -> tuple[_CompactedSnapshot | None, list[_Batch]]:
        """Return the latest compacted snapshot and the batches written after it."""
        snapshot = max(self._compactions(), default=None)
        compacted_through = snapshot[:2] if snapshot else (0, 0)
        return snapshot, [
            batch
            for batch in self._batches_from(compacted_through[0])
            if batch[:2] > compacted_through
        ]

    def _retired(self) -> list[Location]:
        *older, latest = self._compactions() or [_CompactedSnapshot(0, 0, 0)]
        batch_dirs = [
            self._batches / batch.folder
            for batch in self._batches_from(0)
            if batch[:2] <= latest[:2]
        ]
        return batch_dirs + [self._compacted / snapshot.folder for snapshot in older]

    def _remove_retired(self) -> list[str]:
        *older, latest = self._compactions() or [_CompactedSnapshot(0, 0, 0)]
        for snapshot in older:
            catalog.drop_bucketed_table(self._compacted / snapshot.folder)
        remaining_paths = [
            folder.path for folder in self._retired() if not folder.remove_if_own()
        ]
        old_turn_dirs = (
            self._batches / f"turn={turn}"
            for turn in self._batches.values("turn")
            if int(turn) < latest.turn
        )
        for turn_dir in old_turn_dirs:
            if not any((turn_dir / writer).names() for writer in turn_dir.names()):
                turn_dir.remove_if_own()
        return remaining_paths

    def _bytes(self, snapshot: _CompactedSnapshot | None, batches: list[_Batch]) -> int:
        snapshot_bytes = (self._compacted / snapshot.folder).size() if snapshot else 0
        return snapshot_bytes + sum(
            (self._batches / batch.folder).size() for batch in batches
        )

    def _rows(
        self, snapshot: _CompactedSnapshot | None, batches: list[_Batch]
    ) -> DataFrame:
        """Merge the snapshot with later batches, shuffling only updated keys unless the batches exceed it in size."""
        delta_df = self._read_batches(batches)
        if not snapshot:
            if len({batch.turn for batch in batches}) > 1:
                return self._last_writes(delta_df)
            return (
                self._last_of_turn(delta_df, "turn", "writer")
                if len(batches) > 1
                else delta_df
            )
        snapshot_df = self.spark.table(self._catalog_name(snapshot))
        if not batches:
            return snapshot_df
        if self._bytes(None, batches) > self._bytes(snapshot, []):
            return self._last_writes(snapshot_df.unionByName(delta_df))
        unmatched_df, matched_df = (
            snapshot_df.join(delta_df.select(self._key), self._key, how)
            for how in ("left_anti", "left_semi")
        )
        return self._last_writes(matched_df.unionByName(delta_df)).unionByName(
            unmatched_df
        )

    def _last_writes(self, rows: DataFrame) -> DataFrame:
        latest_df = latest_per_key(
            rows, self._key, write_order_expr(self.layout.position)
        )
        return latest_df.select(*self.layout.columns, "turn", "writer")

    def _last_of_turn(self, rows: DataFrame, *constant_cols: str) -> DataFrame:
        """Deduplicate within one turn. Ordering by a single number lets Spark use hash instead of sort aggregation."""
        position = f"coalesce({self.layout.position}, {-(2**63)}L)"
        return latest_per_key(rows, [*self._key, *constant_cols], position).select(
            rows.columns
        )

    def _read_batches(self, batches: list[_Batch]) -> DataFrame:
        schema = f"{self.layout.schema}, {ORIGIN_SCHEMA}, batch_no bigint"
        return self._batches.read_partitions(
            (batch.folder for batch in batches), schema
        ).drop("batch_no")

    def _catalog_name(self, snapshot: _CompactedSnapshot) -> str:
        schema = f"{self.layout.schema}, {ORIGIN_SCHEMA}"
        return catalog.register_bucketed_table(
            self._compacted / snapshot.folder, schema, self._key, snapshot.buckets
        )

    def _update_catalog(self) -> None:
        """Sync registered views and their partitions. The order of the steps keeps each view correct throughout."""
        for name in self.location.values("_view"):
            if self.spark.catalog.tableExists(table := f"{name}_batches"):
                with _CATALOG_LOCK:
                    snapshot, batches = self._live()
                    catalog.add_partitions(
                        self.spark, table, [batch.folder for batch in batches]
                    )
                    self._define_view(
                        name, snapshot, max(batches, default=_Batch(0, 0, ""))
                    )
                    catalog.drop_partitions_except(
                        self.spark, table, [batch.folder for batch in batches]
                    )

    def _define_view(
        self, name: str, snapshot: _CompactedSnapshot | None, latest_batch: _Batch
    ) -> None:
        """Create or replace the view. As in :meth:`read`, snapshot rows are shuffled only if their key was updated.

        The view is pinned to ``latest_batch`` so that all scans in a query are consistent during concurrent writes.
        """
        batch_filter = f"turn < {latest_batch.turn} OR turn = {latest_batch.turn} AND batch_no <= {latest_batch.batch_no}"
        delta_sql = f"(SELECT * FROM {name}_batches WHERE {batch_filter})"
        snapshot_table = snapshot and self._catalog_name(snapshot)
        columns = [*self.layout.columns, "turn", "writer"]
        order_expr = write_order_expr(self.layout.position)
        columns_sql = ", ".join(columns)
        key_sql = ", ".join(self._key)
        agg_sql = ", ".join(
            (
                column
                if column in self._key
                else f"max_by({column}, {order_expr}) {column}"
            )
            for column in columns
        )
        matched_sql, unmatched_sql = (
            (
                f"UNION ALL SELECT {columns_sql} FROM {snapshot_table} LEFT {how} JOIN {delta_sql} USING ({key_sql})"
                if snapshot_table
                else ""
            )
            for how in ("SEMI", "ANTI")
        )
        dedup_sql = f"SELECT {agg_sql} FROM (SELECT {columns_sql} FROM {delta_sql} {matched_sql}) GROUP BY {key_sql}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {dedup_sql} {unmatched_sql}")

    def _check_layout(self, actual_layout: str | None) -> None:
        if actual_layout != self.layout.name:
            raise ValueError(
                f"the table at {self.location.path} has layout {actual_layout}, not {self.layout.name}"
            )
