"""Test reports on small synthetic inputs against manually calculated results."""

from datetime import UTC, datetime, timedelta
from math import nan

import pytest
from pyspark.sql.functions import col

from roadband.jobs import tables
from roadband.reports import deliveries, message_log, risk_quality, write_log
from roadband.sources.csv_files import DELIVERY_SCHEMA
from roadband.sources.dataset import STORED_SCHEMA
from roadband.sources.keyed_table import KeyedTable
from roadband.sources.logs import MESSAGE_SCHEMA
from roadband.sources.messages import filter_storable
from roadband.sources.predictions import BAND_KEYED_LAYOUT, WRITE_SCHEMA
from roadband.workspace import create_small_dataframe
from tests.compare import assert_rows_equal
from tests.made_up import payload, to_uuid

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)
DAY = timedelta(days=1)


def writes(spark, columns: str, rows: list[tuple]):
    return create_small_dataframe(
        spark,
        [dict(zip(columns.split(), row, strict=True)) for row in rows],
        WRITE_SCHEMA,
    )


def test_auc_counts_ties_as_half(spark):
    valid_rows = [
        (0.9, 1, NOON),
        (0.5, 1, NOON),
        (0.5, 2, NOON),
        (0.1, 3, NOON),
        (0.7, 4, NOON + DAY),
        (0.2, 1, None),
    ]
    invalid_rows = [
        ("LOW", nan, 1, NOON),
        ("LOW", 0.3, 9, NOON),
        ("ERROR", 0.0, 1, NOON),
    ]
    rows = [("LOW", *row) for row in valid_rows] + invalid_rows
    writes_df = writes(
        spark, "predicted_risk risk_value actual_severity accident_time", rows
    )
    # Across all days, 0.9 outranks three negatives, 0.5 outranks one and ties with one, and 0.2 outranks one.
    expected = [
        ("2024-03-01", 2, 2, 3.5 / 4),
        ("2024-03-02", 0, 1, None),
        ("ALL", 3, 3, 5.5 / 9),
    ]
    assert_rows_equal(risk_quality.auc_by_day(writes_df), expected)


@pytest.mark.parametrize("hot_id", ["a", "nobody"])
def test_band_intervals_match_for_hot_and_cold_keys(spark, monkeypatch, hot_id):
    monkeypatch.setattr(
        write_log, "is_frequent", lambda *_: col("accident_id") == hot_id
    )
    band_history = [
        (1, "LOW"),
        (3, "LOW"),
        (3, "LOW"),
        (4, "HIGH"),
        (7, "LOW"),
        (9, "LOW"),
    ]
    writes_df = writes(
        spark,
        "accident_id write_seq predicted_risk",
        [*(("a", *row) for row in band_history), ("b", 2, "HIGH")],
    )
    expected = [
        ("a", 1, "LOW", None, 1, 4, 2),
        ("a", 2, "HIGH", "LOW", 4, 7, 1),
        ("a", 3, "LOW", "HIGH", 7, None, 2),
        ("b", 1, "HIGH", None, 2, None, 1),
    ]
    assert_rows_equal(write_log.compute_band_intervals(writes_df), expected)


def test_as_of_includes_only_events_before_cutoff(spark):
    rows = [
        ("a", 1, "HIGH", NOON),
        ("a", 2, "LOW", NOON - DAY),
        *[("a", 3, "MEDIUM", None)] * 2,
        ("b", 4, "LOW", NOON),
    ]
    writes_df = writes(spark, "accident_id write_seq predicted_risk event_time", rows)
    assert_rows_equal(
        write_log.as_of(writes_df, NOON), [("a", 2, "LOW", None, None, "MEDIUM", 1)]
    )


def test_counts_mismatches_between_band_and_risk_value(spark):
    rows = [
        (1, "HIGH", nan),
        (1, "HIGH", nan),
        (5, "HIGH", 1.5),
        (2, "LOW", 0.3),
        (3, "ERROR", 0.0),
        (4, "HIGH", 0.7),
    ]
    mismatches_df = write_log.find_band_mismatches(
        writes(spark, "write_seq predicted_risk risk_value", rows)
    )
    assert_rows_equal(
        mismatches_df, [("HIGH", "ERROR", 2, 1, 5), ("LOW", "MEDIUM", 1, 2, 2)]
    )


def test_reports_gaps_of_at_least_30_minutes_as_outages(spark):
    timestamps = [NOON + timedelta(minutes=minutes) for minutes in (0, 29, 59, 60, 200)]
    messages_df = create_small_dataframe(
        spark,
        [(seq, ts, None) for seq, ts in enumerate(reversed(timestamps))],
        MESSAGE_SCHEMA,
    )
    assert_rows_equal(
        message_log.find_outages(messages_df),
        [
            (timestamps[1], timestamps[2], 1800.0),
            (timestamps[3], timestamps[4], 8400.0),
        ],
    )


def test_duplicate_files_reference_first_delivery(spark):
    contents = [b"one", b"two", b"one", b"", b"", b"one"]
    files_df = create_small_dataframe(
        spark,
        [(n, f"{n}.csv", content) for n, content in enumerate(contents)],
        DELIVERY_SCHEMA,
    )
    assert_rows_equal(
        deliveries.find_duplicate_files(files_df),
        [(2, "2.csv", 3, 0, 3), (5, "5.csv", 3, 0, 3)],
    )


def test_replays_only_missing_accidents(spark, model, tmp_path):
    events = [("written", 1), ("stored", 1), ("lost", 2), ("lost", 3)]
    message_rows = [
        (seq, NOON, payload(accident_id, 30, -90, severity))
        for seq, (accident_id, severity) in enumerate(events)
    ]
    decoded_df = filter_storable(
        create_small_dataframe(spark, message_rows, MESSAGE_SCHEMA)
    )
    stored_df = create_small_dataframe(
        spark, [{"accident_uuid": to_uuid("stored")}], STORED_SCHEMA
    )
    missing_df = message_log.unstored(
        decoded_df, writes(spark, "accident_id", [("written",)]), stored_df
    )

    table = KeyedTable(spark, tmp_path, BAND_KEYED_LAYOUT).create()
    tables.replay_missing_accidents(decoded_df, missing_df, model, table)
    assert_rows_equal(
        table.read().select("accident_uuid", "write_seq", "actual_severity"),
        [(to_uuid("lost"), 3, 3)],
    )
