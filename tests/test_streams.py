"""Test stream restarts, arrival order and live execution. Stream outputs are compared with reference SQL elsewhere."""

import os
import time
from collections import Counter
from datetime import UTC, datetime, timedelta
from math import ceil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substring_index, xxhash64

from roadband.jobs.chain import run_band_count_pipeline
from roadband.jobs.tables import apply_write_log
from roadband.model.bundle import (
    load_current,
    save_next_release,
    save_release,
    list_saved_versions,
    model_to_dataframe,
)
from roadband.plans import sql, streams
from roadband.reports import serving
from roadband.sources.csv_files import DropFolder
from roadband.sources.dataset import Dataset
from roadband.sources.external_store import open_store
from roadband.sources.keyed_table import KeyedTable
from roadband.sources.logs import ParquetLog, import_log
from roadband.sources.predictions import (
    BAND_KEYED_LAYOUT,
    ID_KEYED_SEVERITY_LAYOUT,
    ID_KEYED_LAYOUT,
)
from roadband.streaming.dashboard import (
    LatestPoints,
    LiveAccidentCounts,
    LiveBandCounts,
)
from roadband.streaming.events import BandEscalations, FirstDeliveries
from roadband.streaming.job import StreamSettings
from roadband.streaming.learning import OnlineLearner
from roadband.streaming.monitors import (
    HighRiskAlerts,
    HourlyBandCounts,
    LogHealth,
    ModelAccuracy,
)
from roadband.streaming.publisher import FilePublisher
from roadband.streaming.replay import Replay
from roadband.streaming.scorer import (
    LEGACY_OPTIONS,
    JournalScorer,
    RolloverScorer,
    ScorerOptions,
    StoreScorer,
    TableScorer,
)
from roadband.workspace import create_small_dataframe
from tests.compare import assert_rows_equal, query, rows
from tests.made_up import CSV_HEADER, HOT_ID, to_csv_bytes, payload

MESSAGE_LIMIT, WRITE_LIMIT = 160, 200


@pytest.fixture(scope="module")
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


@pytest.fixture(scope="module")
def logs(data, tmp_path_factory):
    """Return ordered and shuffled versions of each log, with a batch limit that yields two micro-batches."""

    def with_shuffled_order(df, order_column):
        return df.withColumn("arrival", xxhash64(order_column)), "arrival"

    log_specs = {
        "messages": (data.messages, "seq", MESSAGE_LIMIT),
        "writes": (data.writes, "write_seq", WRITE_LIMIT),
        "shuffled messages": (
            *with_shuffled_order(data.messages, "seq"),
            MESSAGE_LIMIT,
        ),
        "shuffled writes": (
            *with_shuffled_order(data.writes, "write_seq"),
            WRITE_LIMIT,
        ),
    }
    return {
        name: (
            import_log(df, tmp_path_factory.mktemp("log"), order_column),
            batch_limit,
        )
        for name, (df, order_column, batch_limit) in log_specs.items()
    }


def make_table_scorer(
    spark, folder, models, layout=ID_KEYED_LAYOUT, options=ScorerOptions()
):
    return TableScorer(
        spark, folder, models, KeyedTable(spark, f"{folder}/table", layout), options
    )


def crash_in_second_batch(job, log, batch_limit):
    def inject_failure(batch_no):
        if batch_no == 1:
            raise OSError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        job.start(
            log, StreamSettings(batch_limit, None), inject_failure
        ).awaitTermination()


def make_store_scorer(spark, folder, data):
    store = open_store(spark, "parquet", {"path": f"{folder}/store"})
    if not os.path.exists(f"{folder}/store"):
        store.deliver(data.stored)
    return StoreScorer(spark, folder, data.models_path, store)


def make_message_log(spark, folder, payloads):
    log = ParquetLog(spark, folder).create()
    log.send(create_small_dataframe(spark, zip(payloads), "payload binary").coalesce(1))
    return log, None


# Maps each statement to its input log and a job factory that takes (session, folder) and the dataset.
JOBS = {
    "stream_score_id_table": (
        "shuffled messages",
        lambda args, data: make_table_scorer(*args, data.models_path),
    ),
    "stream_score_band_table": (
        "shuffled messages",
        lambda args, data: make_table_scorer(
            *args, data.models_path, BAND_KEYED_LAYOUT
        ),
    ),
    "stream_score_external_store": (
        "messages",
        lambda args, data: make_store_scorer(*args, data),
    ),
    "stream_model_rollover": (
        "shuffled messages",
        lambda args, data: RolloverScorer(*args, data.models_path),
    ),
    "stream_log_health": ("shuffled messages", lambda args, data: LogHealth(*args)),
    "stream_hourly_band_counts": (
        "shuffled writes",
        lambda args, data: HourlyBandCounts(*args),
    ),
    "stream_live_id_counts": (
        "shuffled messages",
        lambda args, data: LiveAccidentCounts(*args, data.models_path),
    ),
    "stream_latest_map_points": (
        "shuffled messages",
        lambda args, data: LatestPoints(*args, data.models_path),
    ),
    "stream_live_band_counts": (
        "shuffled writes",
        lambda args, data: LiveBandCounts(*args, data.stored),
    ),
    "stream_high_risk_alerts": (
        "shuffled writes",
        lambda args, data: HighRiskAlerts(*args),
    ),
    "stream_first_deliveries": ("messages", lambda args, data: FirstDeliveries(*args)),
    "stream_model_accuracy": (
        "messages",
        lambda args, data: ModelAccuracy(*args, data.models_path),
    ),
    "stream_band_escalations": ("writes", lambda args, data: BandEscalations(*args)),
}


@pytest.mark.parametrize(
    ("layout", "options", "clock_columns"),
    [
        (BAND_KEYED_LAYOUT, LEGACY_OPTIONS, ["accident_time", "event_time"]),
        (ID_KEYED_SEVERITY_LAYOUT, ScorerOptions(), []),
    ],
    ids=["legacy", "graded"],
)
def test_crash_recovery_matches_uninterrupted_run(
    spark, logs, models, tmp_path, layout, options, clock_columns
):
    def make_scorer(name):
        return make_table_scorer(spark, f"{tmp_path}/{name}", models, layout, options)

    def run_to_completion(job):
        job.catch_up(*logs["shuffled messages"])
        return job.read_own().drop(*clock_columns)

    crash_in_second_batch(make_scorer("crashed"), *logs["shuffled messages"])
    expected = run_to_completion(make_scorer("calm")).toArrow()
    assert len(expected) > 0
    assert_rows_equal(run_to_completion(make_scorer("crashed")), expected)


def test_replays_small_files_in_place(spark, data, tmp_path):
    path = f"{tmp_path}/messages"
    data.messages.write.option("maxRecordsPerFile", 60).parquet(path)
    replay = Replay.of(spark.read.parquet(path), path, share=0.5)
    assert replay.source.path == path

    scorer = JournalScorer(spark, f"{tmp_path}/scorer", data.models_path)
    replay.through(scorer)
    batch_sizes = [
        size for _, size in rows(scorer.outcomes().groupBy("batch_no").count())
    ]
    assert (
        sum(batch_sizes) == replay.rows == data.messages.count()
        and max(batch_sizes) <= replay.batch_limit
    )


def test_bounded_batches_process_messages_exactly_once_in_order(spark, odd_dir):
    outcomes_df = streams.stream_bounded_restart(spark, odd_dir)
    expected_sql = "-- uses: scored_messages\nSELECT seq, if(storable, predicted_risk, 'REJECTED') FROM scored_messages"
    assert_rows_equal(
        outcomes_df.drop("batch_no"), query(odd_dir, sql.render_sql(expected_sql))
    )
    batch_numbers = [row.batch_no for row in outcomes_df.orderBy("seq").collect()]
    assert batch_numbers == sorted(batch_numbers) and len(set(batch_numbers)) >= 3
    assert max(Counter(batch_numbers).values()) <= max(
        100, ceil(len(batch_numbers) / 4)
    )


def test_legacy_mode_preserves_original_behavior(spark, odd_dir):
    started_at = datetime.now(UTC)
    result_df = streams.stream_score_legacy_mode(spark, odd_dir)
    expected_sql = """-- uses: raw_and_scaled_places AS places, scores
        SELECT replace({band(p[1])}, 'ERROR', 'HIGH') AS band, {uuid(id)} AS key, seq, m.latitude, m.longitude, severity
        FROM (SELECT *, coalesce(accident_id, 'None') AS id FROM messages) m
        LEFT JOIN (SELECT * FROM scores WHERE NOT scaled) USING (latitude, longitude)
        WHERE m.latitude IS NOT NULL AND m.longitude IS NOT NULL AND severity IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY band, key ORDER BY seq DESC) = 1"""
    assert_rows_equal(
        result_df.drop("stored_at"), query(odd_dir, sql.render_sql(expected_sql))
    )
    assert all(
        started_at <= stored_at <= datetime.now(UTC)
        for stored_at in result_df.toArrow()["stored_at"].to_pylist()
    )


def test_write_failure_prevents_batch_commit(spark, logs, models, tmp_path):
    (tmp_path / "predictions").write_text("a file where the folder should be")
    with pytest.raises(StreamingQueryException):
        JournalScorer(spark, str(tmp_path), models).catch_up(*logs["messages"])
    assert not list(tmp_path.glob("checkpoint/commits/[0-9]*"))


def test_scorer_fails_fast_on_missing_model_or_log(spark, models, tmp_path):
    with pytest.raises(FileNotFoundError, match="model"):
        make_table_scorer(spark, str(tmp_path), f"{tmp_path}/nowhere")
    assert not list(tmp_path.iterdir())
    with pytest.raises(FileNotFoundError, match="log"):
        make_table_scorer(spark, str(tmp_path), models).start(
            ParquetLog(spark, tmp_path / "nowhere")
        )


def test_running_scorer_picks_up_new_messages_and_model_releases(
    spark, model, tmp_path
):
    assert StreamSettings() == StreamSettings(
        batch_limit=100, trigger_interval="5 seconds"
    )
    log = ParquetLog(spark, tmp_path / "log").create()
    models_path = f"{tmp_path}/models"
    save_release(spark, model, models_path)
    scorer = RolloverScorer(spark, f"{tmp_path}/scorer", models_path)

    def send_and_wait(accident_id):
        log.send(
            create_small_dataframe(
                spark, [(payload(accident_id, 30, -90, 2),)], "payload binary"
            ),
            ["payload"],
        )
        streaming_query.processAllAvailable()

    streaming_query = scorer.start(log, StreamSettings(trigger_interval="1 second"))
    try:
        send_and_wait("before")
        save_next_release(spark, model, models_path)
        send_and_wait("after")
    finally:
        streaming_query.stop()
    scored_df = scorer.read().select("seq", "accident_id", "model_version")
    assert rows(scored_df) == [
        (1, "before", model.version),
        (2, "after", model.version + 1),
    ]


def test_pipeline_processes_only_new_files(spark, models, tmp_path):
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    records = [
        ["A-1", "", 30, -90, 2],
        ["A-2", "", 30, -90, 2],
        ["", "", 1, 1, 1],
        ["B", "", "x", 1, 1],
    ]
    csv_bytes = to_csv_bytes([CSV_HEADER, *records])
    (drop_dir / "first.csv").write_bytes(csv_bytes)
    counts = [
        rows(
            run_band_count_pipeline(spark, drop_dir, models, f"{tmp_path}/work").drop(
                "predicted_risk"
            )
        )
    ]

    # Redeliver the same content under a new file name with a much older modification time.
    (drop_dir / "second.csv").write_bytes(csv_bytes)
    old_mtime = time.time() - timedelta(days=900).total_seconds()
    os.utime(drop_dir / "second.csv", (old_mtime, old_mtime))
    counts += [
        rows(
            run_band_count_pipeline(spark, drop_dir, models, f"{tmp_path}/work").drop(
                "predicted_risk"
            )
        )
    ]

    assert counts == [[(2, 2, 1.0)], [(4, 2, 1.0)]]
    for stage, reason in {"publisher": "latitude", "scorer": "id"}.items():
        rejects_df = spark.read.option("recursiveFileLookup", True).parquet(
            f"{tmp_path}/work/{stage}/rejects"
        )
        assert rows(rejects_df.select("reason")) == [(reason,)] * 2


def test_online_learning_reduces_loss_and_is_idempotent_on_replay(
    spark, models, model, tmp_path
):
    # The model starts with random weights, and every accident has severity 3.
    message_rows = [
        (n, payload(f"A-{n}", 26 + n % 23, -120 + n % 47, 3)) for n in range(2000)
    ]
    log = ParquetLog(spark, tmp_path / "log").create()
    log.append(
        create_small_dataframe(
            spark, message_rows, "seq bigint, payload binary"
        ).coalesce(1)
    )

    learner = OnlineLearner(spark, f"{tmp_path}/learner", models)
    first_batch, second_batch = (
        learner.rehearse_crash(log, batch_limit=1000).orderBy("batch_no").collect()
    )
    assert (first_batch.model_version, first_batch.accidents, first_batch.loss) == (
        model.version,
        1000,
        first_batch.frozen_loss,
    )
    assert (
        second_batch.model_version == model.version + 1
        and second_batch.loss < second_batch.frozen_loss
    )
    assert list_saved_versions(spark, learner.models) == [
        model.version + step for step in range(3)
    ]
    assert load_current(spark, learner.models).scaler == model.scaler
    assert learner.journal.read().count() == len(message_rows)


def test_last_write_wins_across_writers(spark, data, tmp_path):
    tables = [
        KeyedTable(spark, tmp_path / layout.name, layout).create()
        for layout in (BAND_KEYED_LAYOUT, ID_KEYED_LAYOUT)
    ]
    apply_write_log(data.writes, *tables)

    def make_scorer_and_log(name, seq=None, severity=None):
        log = ParquetLog(spark, tmp_path / f"log-{name}").create()
        if severity:
            log.append(
                create_small_dataframe(
                    spark, [(seq, None, payload(HOT_ID, 30, -90, severity))], log.schema
                )
            )
        return TableScorer(spark, f"{tmp_path}/{name}", data.models_path, tables), log

    def assert_latest_severity(severity):
        for table in tables:
            assert rows(
                table.read().where("actual_severity > 70").select("actual_severity")
            ) == [(severity,)]
            assert (
                serving.get_latest_rows(table.read(), 1).first().actual_severity
                == severity
            )

    TableScorer.catch_up(*make_scorer_and_log("a", 2**63 - 2, 71))
    assert_latest_severity(71)
    scored_df = tables[1].read().where("actual_severity = 71")
    apply_write_log(
        scored_df.withColumns(
            {"write_seq": lit(5).cast("bigint"), "actual_severity": lit(72)}
        ),
        *tables,
    )
    assert_latest_severity(72)

    # This scorer fails before committing its batch and retries it only after the other scorer has written again.
    interrupted_scorer, log = make_scorer_and_log("b", -(2**63), 73)
    with pytest.raises(StreamingQueryException, match="division"):
        interrupted_scorer.start(
            log, StreamSettings(None, None), lambda batch_no: 1 / batch_no
        ).awaitTermination()
    assert_latest_severity(73)
    TableScorer.catch_up(*make_scorer_and_log("a", 2**63 - 1, 74))
    assert_latest_severity(74)
    TableScorer.catch_up(*make_scorer_and_log("b"))
    assert_latest_severity(74)


def test_manifest_records_each_input_file_exactly_once(spark, tmp_path):
    drop_dir = tmp_path / "drop"
    csv_bytes = to_csv_bytes([CSV_HEADER, ["A-1", "", 30, -90, 2]])
    drop_dir.mkdir()
    files = {
        "a.csv": csv_bytes,
        "c.csv": csv_bytes,
        "_b.csv": csv_bytes,
        "empty.csv": b"",
        "_SUCCESS": b"",
    }
    for basename, content in files.items():
        (drop_dir / basename).write_bytes(content)
        os.utime(drop_dir / basename, (1000, 1000))

    publisher = FilePublisher(
        spark, f"{tmp_path}/work", ParquetLog(spark, tmp_path / "log").create()
    )
    manifest_df = publisher.rehearse_crash(DropFolder(spark, drop_dir), 2)
    basename = substring_index("file_name", "/", -1)
    assert_rows_equal(
        manifest_df.select(basename, "valid_records"),
        [("a.csv", 1), ("c.csv", 1), ("_b.csv", 0), ("empty.csv", 0)],
    )
    assert manifest_df.select("file_id").distinct().count() == 4
    rejects_df = publisher.rejects.read().select(basename, "reason")
    assert_rows_equal(
        rejects_df, [("_b.csv", "hidden_name"), ("empty.csv", "missing_column")]
    )

    (drop_dir / "_alone.csv").write_bytes(csv_bytes)
    manifest_df = publisher.catch_up(DropFolder(spark, drop_dir))
    assert manifest_df.count() == 5 and rows(
        manifest_df.where("batch_no IS NULL").select(basename)
    ) == [("_alone.csv",)]


def test_rollover_loads_only_releases_required_by_batch(spark, model, tmp_path):
    start_time = datetime(2024, 1, 1, tzinfo=UTC)
    base_release = model_to_dataframe(spark, model).toArrow().to_pylist()[0]
    releases = [
        base_release
        | {"model_version": n, "released_at": start_time + timedelta(days=n)}
        for n in range(300)
    ]
    pq.write_table(
        pa.Table.from_pylist(
            releases, model_to_dataframe(spark, model).toArrow().schema
        ),
        tmp_path / "models.parquet",
    )
    message_rows = [
        (n, start_time + timedelta(days=n, hours=1), payload("A-1", 30, -90, 2))
        for n in (297, 299)
    ]
    log = ParquetLog(spark, tmp_path / "log").create()
    log.append(create_small_dataframe(spark, message_rows, log.schema).coalesce(1))

    scorer = RolloverScorer(spark, f"{tmp_path}/scorer", f"{tmp_path}/models.parquet")
    assert rows(scorer.catch_up(log).select("seq", "model_version")) == [
        (297, 297),
        (299, 299),
    ]
    assert sorted(scorer._releases) == [297, 298, 299]


def test_online_training_batches_are_independent_of_partition_count(spark, data):
    results = []
    for num_partitions in (2, 7):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        session.conf.set("spark.sql.adaptive.enabled", num_partitions == 2)
        results.append(
            streams.stream_online_training(session, data.folder, timedelta(days=4))
        )
    arrival_times = data.messages.toArrow()["received_at"].to_pylist()
    assert (
        results[0].count()
        == len(
            {received_at.timestamp() // (4 * 86_400) for received_at in arrival_times}
        )
        > 1
    )
    assert_rows_equal(*results)


def test_small_batch_writes_only_updated_keys_to_state(spark, models, tmp_path):
    log, batch_limit = make_message_log(
        spark, tmp_path / "log", [payload(f"A-{n}", 30, -90, 2) for n in range(400)]
    )
    job = LiveAccidentCounts(spark, f"{tmp_path}/counts", models)
    job.catch_up(log, batch_limit)
    log.send(
        create_small_dataframe(spark, [(payload("A-1", 45, -70, 2),)], "payload binary")
    )
    job.catch_up(log, batch_limit)
    assert (
        spark.read.parquet(f"{tmp_path}/counts/bands/batches")
        .where("batch_no = 1")
        .count()
        == 1
    )
    assert job.read().agg(F.sum("accidents")).first()[0] == 400


def test_upserts_share_column_pruned_cache_materialized_by_rejects_write(
    spark, models, tmp_path, capsys
):
    # Synthetic messages: a duplicate ID, coordinates without an ID, and null, empty and malformed payloads.
    payloads = [
        payload("A-1", 30, -90, 2),
        payload("A-1", 30, -90, 3),
        payload(None, 30, -90, 2),
        None,
        b"",
        b"{",
    ]
    log, _ = make_message_log(spark, tmp_path / "log", payloads)
    reject_batches_at_upsert = []

    class SpyTable(KeyedTable):
        def upsert(self, writes, writer, batch_no):
            reject_batches_at_upsert.append(scorer.rejects.parts())
            writes.explain()
            super().upsert(writes, writer, batch_no)

    tables = [
        SpyTable(spark, tmp_path / layout.name, layout)
        for layout in (BAND_KEYED_LAYOUT, ID_KEYED_LAYOUT)
    ]
    scorer = TableScorer(spark, f"{tmp_path}/scorer", models, tables)
    scorer.catch_up(log, 3)

    cached_relations = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "InMemoryRelation" in line
    ]
    assert reject_batches_at_upsert == [[0], [0], [0, 1], [0, 1]] and len(
        cached_relations
    ) == len(reject_batches_at_upsert)
    assert all(
        "predicted_risk" in line and "probabilities" not in line and "_text" not in line
        for line in cached_relations
    )
    for table in tables:
        assert rows(table.read().select("write_seq", "actual_severity")) == [(2, 3)]
    expected_reasons = ["id", "unreadable", "unreadable", "unreadable"]
    assert rows(scorer.rejects.read().select("seq", "reason", "payload")) == list(
        zip(range(3, 7), expected_reasons, payloads[2:])
    )
