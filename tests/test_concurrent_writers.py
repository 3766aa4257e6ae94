"""Tests for race conditions between writers. Most inject a concurrent operation just before a rename."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from roadband.model.bundle import save_next_release, list_saved_versions
from roadband.sources import logs
from roadband.sources.folders import Location
from roadband.sources.keyed_table import KeyedTable, TableLayout
from roadband.sources.logs import ParquetLog, ProducerBatch
from roadband.workspace import create_small_dataframe
from tests.compare import rows

LAYOUT = TableLayout("notes", "key string, seq bigint, note string", ("key",), "seq")


def write(
    spark, table_dir, key: str, note: str, writer: str | None = None, batch_no: int = 0
) -> None:
    """Upsert one row through a new KeyedTable instance to simulate a freshly started process."""
    updates_df = create_small_dataframe(spark, [(key, batch_no, note)], LAYOUT.schema)
    KeyedTable(spark, table_dir, LAYOUT).create().upsert(updates_df, writer, batch_no)


def read_notes(spark, table_dir) -> dict[str, str]:
    return dict(rows(KeyedTable(spark, table_dir, LAYOUT).read().select("key", "note")))


def send(spark, log_dir, producer: str, batch_no: int = 0) -> None:
    batch_df = create_small_dataframe(
        spark, [(f"{producer}{batch_no}-{n}",) for n in range(2)], "note string"
    )
    ParquetLog(spark, log_dir, "seq bigint, note string").append_in_order(
        batch_df, ["note"], ProducerBatch(producer, batch_no)
    )


def read_write_log(spark, log_dir) -> list[tuple]:
    return sorted(rows(spark.read.parquet(str(log_dir)).select("seq", "note")))


@pytest.fixture
def before_publishing(monkeypatch):
    """Return a function that registers a hook to run once, before a directory with the given prefix is published."""
    original_publish = Location.publish

    def register_hook(prefix: str, hook) -> None:
        def publish_with_hook(staging_dir, target, **options):
            if target.path.rpartition("/")[2].startswith(prefix):
                monkeypatch.setattr(Location, "publish", original_publish)
                hook()
            return original_publish(staging_dir, target, **options)

        monkeypatch.setattr(Location, "publish", publish_with_hook)

    return register_hook


def test_batch_replayed_after_compaction_does_not_overwrite_later_load(spark, tmp_path):
    write(spark, tmp_path, "k", "scored", "scorer", 7)
    for _ in range(2):
        write(spark, tmp_path, "k", "loaded")
        KeyedTable(spark, tmp_path, LAYOUT).compact()
    write(spark, tmp_path, "k", "scored", "scorer", 7)
    assert read_notes(spark, tmp_path) == {"k": "loaded"}
    write(spark, tmp_path, "k", "scored anew", "scorer", 8)
    assert read_notes(spark, tmp_path) == {"k": "scored anew"}


def test_writer_state_survives_expiry_of_compacted_batches(spark, tmp_path):
    write(spark, tmp_path / "table", "k", "scored", "scorer", 7)
    write(spark, tmp_path / "table", "k", "loaded")
    KeyedTable(spark, tmp_path / "table", LAYOUT).compact()
    table_copy = shutil.copytree(
        tmp_path / "table", tmp_path / "copy", ignore=shutil.ignore_patterns("batches")
    )
    write(spark, table_copy, "k", "scored", "scorer", 7)
    assert read_notes(spark, table_copy) == {"k": "loaded"}


@pytest.mark.parametrize("moment", ["turn=", "batch_no="])
def test_writers_starting_concurrently_do_not_collide(
    spark, tmp_path, before_publishing, moment
):
    before_publishing(moment, lambda: write(spark, tmp_path, "a", "first", "live", 100))
    write(spark, tmp_path, "b", "first", "backfill", 0)
    KeyedTable(spark, tmp_path, LAYOUT).compact()
    write(spark, tmp_path, "b", "second", "backfill", 1)
    assert read_notes(spark, tmp_path) == {"a": "first", "b": "second"}


def test_in_flight_batch_survives_concurrent_load_and_compaction(
    spark, tmp_path, before_publishing
):
    def load_and_compact() -> None:
        write(spark, tmp_path, "b", "loaded")
        KeyedTable(spark, tmp_path, LAYOUT).compact()

    write(spark, tmp_path, "a", "first", "scorer", 0)
    before_publishing("batch_no=", load_and_compact)
    write(spark, tmp_path, "a", "second", "scorer", 1)
    assert read_notes(spark, tmp_path) == {"a": "second", "b": "loaded"}


def test_concurrent_writers_lose_no_rows_and_leave_no_orphan_directories(
    spark, tmp_path
):
    def write_batches(writer: str) -> None:
        for batch_no in range(4):
            write(spark, tmp_path, f"{writer}{batch_no}", writer, writer, batch_no)

    with ThreadPoolExecutor() as pool:
        list(pool.map(write_batches, "abc"))
    assert KeyedTable(spark, tmp_path, LAYOUT).compact().expirable == []
    assert read_notes(spark, tmp_path) == {
        f"{writer}{batch_no}": writer for writer in "abc" for batch_no in range(4)
    }
    assert len(list(tmp_path.glob("batches/*"))) == 1


def test_producer_retries_at_next_offset_after_commit_conflict(
    spark, tmp_path, before_publishing
):
    before_publishing("part=", lambda: send(spark, tmp_path, "b"))
    send(spark, tmp_path, "a")
    assert read_write_log(spark, tmp_path) == list(
        enumerate(["b0-0", "b0-1", "a0-0", "a0-1"], 1)
    )


def test_producer_fails_after_max_attempts_and_can_resend(
    spark, tmp_path, before_publishing, monkeypatch
):
    monkeypatch.setattr(logs, "SEND_ATTEMPTS", 1)
    before_publishing("part=", lambda: send(spark, tmp_path, "b"))
    with pytest.raises(ValueError, match="other senders"):
        send(spark, tmp_path, "a")
    send(spark, tmp_path, "a")
    assert [note for _, note in read_write_log(spark, tmp_path)] == [
        "b0-0",
        "b0-1",
        "a0-0",
        "a0-1",
    ]


def test_concurrent_appends_keep_offsets_contiguous_and_preserve_producer_order(
    spark, tmp_path
):
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                lambda producer: [
                    send(spark, tmp_path, producer, batch_no) for batch_no in range(2)
                ],
                "abc",
            )
        )
    offsets, notes = zip(*read_write_log(spark, tmp_path))
    assert offsets == tuple(range(1, 13))
    assert sorted(notes, key=lambda note: note[0]) == sorted(set(notes))


def test_concurrent_model_releases_get_distinct_versions(
    spark, model, tmp_path, before_publishing
):
    before_publishing("release=", lambda: save_next_release(spark, model, tmp_path))
    assert save_next_release(spark, model, tmp_path).endswith("release=2")
    assert list_saved_versions(spark, tmp_path) == [1, 2]


def test_publish_preserves_target_created_between_exists_check_and_rename(
    spark, tmp_path, monkeypatch
):
    root = Location(spark, tmp_path)
    target = root / "taken"
    (target / "winner").make_folder()
    monkeypatch.setattr(
        Location,
        "exists",
        lambda self, exists=Location.exists: self is not target and exists(self),
    )
    with root.draft() as staging_dir:
        (staging_dir / "loser").make_folder()
        assert not staging_dir.publish(target)
    assert sorted(path.name for path in tmp_path.rglob("*")) == ["taken", "winner"]
