import os
import random
import shutil
import threading
from itertools import batched
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from roadband.sources.logs import ArchivedLog, OrderedLog, ParquetLog, ProducerBatch
from roadband.streaming import inbox
from roadband.streaming.job import StreamJob, StreamSettings
from roadband.workspace import create_small_dataframe
from tests.compare import rows


class BatchRecorder(StreamJob):
    """Record the sequence numbers in each micro-batch of a single run."""

    def __init__(self, spark, folder) -> None:
        super().__init__(spark, str(folder))
        self.batches = []

    def write_batch(self, batch_df, batch_id) -> None:
        self.batches.append(sorted(row.seq for row in batch_df.collect()))

    def read(self) -> list[list[int]]:
        return self.batches


def collect_batches(
    log: OrderedLog, batch_limit: int | None, folder, stop_after: int | None = None
) -> list[list[int]]:
    return BatchRecorder(log.spark, folder).catch_up(log, batch_limit, stop_after)


def send_numbers(
    log: ParquetLog, count: int, producer_batch: ProducerBatch | None = None
) -> None:
    numbers_df = log.spark.range(count, numPartitions=3).selectExpr("-id AS number")
    log.send(
        numbers_df,
        ["number"],
        producer_batch,
        col("number").cast("string").cast("binary"),
    )


@pytest.mark.parametrize("name", ["copy", "a copy [1], 100% ünusual"])
def test_log_order_is_independent_of_modification_time_and_path(spark, tmp_path, name):
    original_log = ParquetLog(spark, tmp_path / "log").create()
    send_numbers(original_log, 8)
    log = ParquetLog(spark, shutil.copytree(tmp_path / "log", tmp_path / name))
    send_numbers(log, 4)
    for age, file in enumerate(sorted((tmp_path / name).glob("*/*.parquet"))):
        os.utime(file, (0, 1_000_000_000 - 100_000_000 * age))
    assert collect_batches(log, 5, tmp_path / "reader") == [
        [1, 2, 3, 4, 5],
        [6, 7, 8, 9, 10],
        [11, 12],
    ]
    payloads = [
        int(payload) for _, payload in sorted(rows(log.read().select("seq", "payload")))
    ]
    assert payloads == [*range(-7, 1), *range(-3, 1)]


def test_stream_resumes_across_multiple_and_empty_parts(spark, tmp_path):
    log = ParquetLog(spark, tmp_path / "log", "seq bigint").create()
    assert collect_batches(log, None, tmp_path / "reader") == []
    for start, end in (0, 3), (3, 12):
        for seq in range(start, end):
            log.append(
                spark.range(seq, seq + 1, numPartitions=1).toDF("seq").where("seq != 5")
            )
        assert collect_batches(log, None, tmp_path / "reader") == [
            [seq for seq in range(start, end) if seq != 5]
        ]


def test_batch_limit_is_independent_of_file_size_and_can_change_on_restart(
    spark, tmp_path
):
    log = ParquetLog(spark, tmp_path / "log").create()
    send_numbers(log, 15_000)
    (only_file,) = log.read().inputFiles()
    assert collect_batches(log, 100, tmp_path / "reader", 150) == [
        list(range(1, 101)),
        list(range(101, 151)),
    ]
    assert collect_batches(log, 9000, tmp_path / "reader") == [
        list(range(151, 9151)),
        list(range(9151, 15_001)),
    ]
    assert spark.read.parquet(f"{tmp_path}/log").inputFiles() == [only_file]
    assert sorted(os.listdir(tmp_path / "reader/inbox")) == [
        "through=15000",
        "through=9150",
    ]


@pytest.mark.parametrize(("one_task_positions", "sort"), [(0, False), (1000, True)])
def test_batches_are_full_despite_offset_gaps_and_duplicates(
    spark, tmp_path, monkeypatch, one_task_positions, sort
):
    monkeypatch.setattr(inbox, "ONE_TASK_POSITIONS", one_task_positions)
    monkeypatch.setattr(inbox, "BATCHES_AHEAD", 2)
    offsets = [-(2**63), *(n**9 for n in range(-9, 11)), 2**63 - 1]
    input_offsets = offsets + offsets[-1:] * 3
    if not sort:
        random.Random(1).shuffle(input_offsets)
    df = create_small_dataframe(spark, zip(input_offsets), "seq bigint").coalesce(1)
    df.write.option("maxRecordsPerFile", 4).parquet(f"{tmp_path}/archive")

    *full_batches, last_batch = map(list, batched(offsets, 5))
    archive = ArchivedLog(spark, tmp_path / "archive", "seq bigint")
    assert collect_batches(archive, 5, tmp_path / "reader") == [
        *full_batches,
        last_batch + offsets[-1:] * 3,
    ]


def test_only_uncommitted_batch_is_replayed_after_crash(spark, tmp_path):
    log = ParquetLog(spark, tmp_path / "log").create()
    send_numbers(log, 9)
    failing_query = BatchRecorder(spark, tmp_path / "reader").start(
        log, StreamSettings(2, None), lambda batch_id: 1 / (batch_id - 1)
    )
    with pytest.raises(StreamingQueryException, match="division"):
        failing_query.awaitTermination()
    assert collect_batches(log, 5, tmp_path / "reader") == [[3, 4], [5, 6, 7, 8, 9]]


def test_concurrent_writes_inherit_job_group_and_finish_before_batch_fails(
    spark, tmp_path
):
    log = ParquetLog(spark, tmp_path / "log").create()
    job = BatchRecorder(spark, tmp_path / "reader")
    send_numbers(log, 1)
    start_barrier = threading.Barrier(2, timeout=30)
    job_group_ids = []

    def fail_write() -> None:
        start_barrier.wait()
        raise OSError("disk full")

    def run_slow_write() -> None:
        start_barrier.wait()
        spark.range(9).count()
        job_group_ids.append(spark.sparkContext.getLocalProperty("spark.jobGroup.id"))

    job.write_batch = lambda *_: job.side_by_side(fail_write, run_slow_write)
    query = job.start(log, StreamSettings(trigger_interval=None))
    with pytest.raises(StreamingQueryException, match="disk full"):
        query.awaitTermination()
    assert job_group_ids == [query.runId]


def test_unreadable_log_terminates_running_query(spark, tmp_path):
    log = ParquetLog(spark, tmp_path / "log").create()
    send_numbers(log, 1)
    query = BatchRecorder(spark, tmp_path / "reader").start(
        log, StreamSettings(trigger_interval="1 second")
    )
    # Publish a deliberately corrupt Parquet file.
    with log.location.draft() as staging_dir:
        (staging_dir / "broken.parquet").write_json("not Parquet")
        staging_dir.publish(log.part(1))
    with pytest.raises(Exception, match="broken.parquet"):
        query.awaitTermination(60)
    assert not query.isActive


def test_resending_batch_is_idempotent_with_interleaved_producers(spark, tmp_path):
    for producer_id, batch_id in [("a", 0), ("b", 0), ("a", 0), ("a", 1)]:
        send_numbers(
            ParquetLog(spark, tmp_path).create(),
            2,
            ProducerBatch(producer_id, batch_id),
        )
    assert rows(ParquetLog(spark, tmp_path).read().select("seq")) == [
        (seq,) for seq in range(1, 7)
    ]


def test_append_rejects_non_increasing_offsets(spark, tmp_path):
    ParquetLog(spark, tmp_path, "id bigint").append(spark.range(5))
    with pytest.raises(ValueError, match="past position 4"):
        ParquetLog(spark, tmp_path, "id bigint").append(spark.range(4, 9))
    assert os.listdir(tmp_path) == ["part=0"]


def test_payloads_are_encoded_after_shuffle_and_cache(
    spark, tmp_path, monkeypatch, capsys
):
    log = ParquetLog(spark, tmp_path / "log").create()
    monkeypatch.setattr(log, "append", lambda df, _: df.explain())
    send_numbers(log, 5)
    above_cache, _, below_cache = capsys.readouterr().out.partition("InMemoryTableScan")
    assert (
        "payload" in above_cache
        and "Exchange" in below_cache
        and "payload" not in below_cache
    )


def test_caught_up_reader_sharing_producer_instance_skips_offset_scan(
    spark, tmp_path, monkeypatch
):
    log = ParquetLog(spark, tmp_path / "a log [1], 100%", "seq bigint").create()
    monkeypatch.setattr(log, "read_parts", Mock(wraps=log.read_parts))
    for offsets, expected in (
        ([-(2**63), 2, 2, None], [[-(2**63), 2, 2]]),
        ([9, 7], [[7, 9]]),
        ([], []),
    ):
        log.append(create_small_dataframe(spark, zip(offsets), log.schema))
        assert collect_batches(log, None, tmp_path / "reader") == expected
    log.read_parts.assert_not_called()


def test_reader_sharing_producer_instance_reads_parts_from_other_producers(
    spark, tmp_path
):
    shared_log, other_log = (
        ParquetLog(spark, tmp_path / "log", "seq bigint").create() for _ in range(2)
    )
    for producers in {1: shared_log, 2: other_log}, {3: other_log, 4: shared_log}:
        for seq, producer in producers.items():
            producer.append(create_small_dataframe(spark, [(seq,)], shared_log.schema))
        assert collect_batches(shared_log, None, tmp_path / "reader") == [
            list(producers)
        ]


def test_resumed_archive_reader_scans_only_partially_consumed_file(
    spark, tmp_path, monkeypatch
):
    def add_file(name, offsets):
        pq.write_table(
            pa.table({"seq": pa.array(offsets, pa.int64())}),
            tmp_path / "archive" / name,
        )

    (tmp_path / "archive").mkdir()
    for name, offsets in {
        "a": [1, 2],
        "b": [5, None, 3, 5],
        "c": [6, 7],
        "d": [],
        "e": [None],
    }.items():
        add_file(name, offsets)
    archive = ArchivedLog(spark, tmp_path / "archive", "seq bigint")
    assert collect_batches(archive, 9, tmp_path / "reader", 3) == [[1, 2, 3]]

    dataframe_cls = type(spark.range(0))
    scanned_files = []
    original_collect = dataframe_cls.collect
    monkeypatch.setattr(
        dataframe_cls,
        "collect",
        lambda df: scanned_files.extend(df.inputFiles()) or original_collect(df),
    )
    assert collect_batches(archive, 9, tmp_path / "reader", 4) == [[5, 5, 6, 7]]
    assert [
        os.path.basename(path) for path in scanned_files if "/archive/" in path
    ] == ["b"]

    add_file("f", [8])
    assert collect_batches(archive, 9, tmp_path / "reader") == [[8]]
    assert collect_batches(archive, None, tmp_path / "other") == [
        [1, 2, 3, 5, 5, 6, 7, 8]
    ]
