import json
from datetime import UTC, datetime

import pytest

from roadband.jobs import publishing
from roadband.plans import ingest, scoring, sql
from roadband.sources import messages, records
from roadband.sources.dataset import Dataset
from roadband.sources.logs import KafkaTopic, ParquetLog
from roadband.workspace import create_small_dataframe
from tests.compare import assert_rows_equal, query, rows
from tests.made_up import CSV_HEADER, to_csv_bytes

FIELDS = ["id", "timestamp", "latitude", "longitude", "severity"]


def test_publishes_one_message_per_valid_record(spark, odd_dir):
    published_df = ingest.publish_accident_files(spark, odd_dir)
    records_sql = "SELECT file_id, record_no, accident_id, start_time_text, latitude, longitude, severity FROM csv_records"
    assert_rows_equal(
        published_df.drop("payload"),
        query(
            odd_dir, sql.render_sql(f"-- uses: csv_records\n{records_sql} WHERE valid")
        ),
    )
    for row in published_df.collect():
        message = json.loads(row.payload)
        assert (
            abs(
                datetime.fromisoformat(message.pop("event_time") + "Z")
                - datetime.now(UTC)
            ).total_seconds()
            < 600
        )
        assert message == dict(zip(FIELDS, row[2:7]))


def test_publish_files_preserves_order_and_writes_audit_output(spark, tmp_path):
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    valid_records = [[f"A-{n}", "", 30, -90, 2] for n in range(5)]
    (drop_dir / "a.csv").write_bytes(
        to_csv_bytes([CSV_HEADER, *valid_records, ["B", "", "x", 1, 1]])
    )
    (drop_dir / "b.csv").write_bytes(to_csv_bytes([CSV_HEADER[:4], ["C", "", 1, 1]]))
    log = ParquetLog(spark, tmp_path / "log").create()

    reports = [
        publishing.publish_files(spark, drop_dir, log, f"{tmp_path}/audit-{run}")
        for run in range(2)
    ]
    assert (
        reports[0]
        == reports[1]
        == publishing.PublishReport(files=2, incomplete_files=1, records=7, messages=5)
    )
    assert_rows_equal(
        messages.decode(log.read()).select("seq", "accident_id"),
        [(n + 1, f"A-{n % 5}") for n in range(10)],
    )
    rejects_df = spark.read.parquet(f"{tmp_path}/audit-0/rejects").select(
        "record_no", "accident_id", "reason", "bad_text"
    )
    assert_rows_equal(
        rejects_df, [(6, "B", "latitude", "x"), (0, None, "missing_column", None)]
    )
    with pytest.raises(FileExistsError):
        publishing.publish_files(spark, drop_dir, log, f"{tmp_path}/audit-0")
    assert len(log.read().inputFiles()) == 2


def test_history_round_trips_through_message_payloads(spark, odd_dir):
    messages_df = ingest.history_to_messages(spark, odd_dir)
    expected_sql = """-- uses: history
        SELECT accident_id, strftime(start_time, '%Y-%m-%d %H:%M:%S'), start_lat, start_lng, severity,
               '2024-04-01T00:00:00'
        FROM history WHERE isfinite(start_lat) AND isfinite(start_lng) AND severity IS NOT NULL"""
    assert_rows_equal(
        messages_df.drop("payload"), query(odd_dir, sql.render_sql(expected_sql))
    )
    assert all(
        json.loads(row.payload) == dict(zip([*FIELDS, "event_time"], row))
        for row in messages_df.collect()
    )


def test_merge_into_history_is_idempotent_except_for_origin(spark, odd_dir, tmp_path):
    data = Dataset(spark, odd_dir)
    validated_df = records.validate_records(data.files.records())
    first_merge_df = publishing.merge_into_history(
        validated_df, data.history, f"{tmp_path}/once"
    )
    second_merge_df = publishing.merge_into_history(
        validated_df, first_merge_df, f"{tmp_path}/twice"
    )
    assert_rows_equal(second_merge_df.drop("origin"), first_merge_df.drop("origin"))
    assert rows(second_merge_df.select("origin").distinct()) == [
        ("kept",),
        ("updated",),
    ]
    reasons = {
        row.reason for row in spark.read.parquet(f"{tmp_path}/once/rejects").collect()
    }
    assert reasons == {"id", "latitude", "longitude", "severity", "missing_column"}


def test_dead_letters_preserve_payloads(spark, odd_dir):
    messages_df = Dataset(spark, odd_dir).messages
    dead_letters_df = messages.select_dead_letters(
        messages.with_reject_reason(messages.decode(messages_df))
    ).select("seq", "payload")
    unstorable_df = messages_df.join(
        messages.filter_storable(messages_df), "seq", "left_anti"
    ).select("seq", "payload")
    assert_rows_equal(dead_letters_df, unstorable_df)


def test_every_message_gets_a_json_prediction(spark, odd_dir):
    scored_df = scoring.score_message_payloads(spark, odd_dir)
    expected_sql = "-- uses: scored_messages\nSELECT seq, accident_id, predicted_risk, risk_value FROM scored_messages"
    assert_rows_equal(
        scored_df.drop("prediction_json"), query(odd_dir, sql.render_sql(expected_sql))
    )
    for row in scored_df.collect():
        assert json.loads(row.prediction_json) == {
            "category": row.category,
            "value": row.risk_value,
        }


def test_converts_kafka_records_to_log_rows(spark):
    topic = KafkaTopic(spark, "broker:9092", partitions=2)
    now = datetime.now(UTC)
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    kafka_df = create_small_dataframe(
        spark, [(0, 0, now, b"a"), (1, 0, now, b"b"), (0, 1, now, None)], schema
    )
    assert_rows_equal(
        topic.as_messages(kafka_df), [(0, now, b"a"), (1, now, b"b"), (2, now, None)]
    )
    assert (
        topic.read_options(100).items()
        >= {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "100"}.items()
    )
    with pytest.raises(Exception, match="more than 2 partitions"):
        topic.as_messages(
            create_small_dataframe(spark, [(2, 0, now, b"c")], schema)
        ).collect()
