import hashlib
import json
from datetime import UTC, datetime
from math import inf, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from roadband.functions import keys, numbers, times
from roadband.functions.bands import HIGH, RiskPolicy, likeliest_severity
from roadband.functions.payloads import (
    MESSAGE_COLUMNS,
    encode_message,
    encode_prediction,
)
from roadband.sources.messages import decode
from roadband.workspace import create_small_dataframe
from tests.compare import assert_rows_equal
from tests.made_up import to_uuid

few_examples = settings(max_examples=5, deadline=None, database=None)


def evaluate_column_function(spark, function, values, data_type="string") -> list:
    df = create_small_dataframe(spark, zip(values), f"value {data_type}")
    return df.select(function(col("value"))).toArrow().column(0).to_pylist()


def assert_function_outputs(
    spark, function, expected: dict, data_type="string"
) -> None:
    assert (
        dict(
            zip(
                expected, evaluate_column_function(spark, function, expected, data_type)
            )
        )
        == expected
    )


@few_examples
@given(st.lists(st.text(), min_size=30, max_size=60))
def test_key_functions_match_standard_library(spark, ids):
    assert evaluate_column_function(spark, keys.accident_uuid, ids) == [
        to_uuid(accident_id) for accident_id in ids
    ]
    digests = [
        hashlib.md5(f"42:{accident_id}".encode()).hexdigest() for accident_id in ids
    ]
    assert evaluate_column_function(spark, keys.is_held_out, ids) == [
        digest < "33333333" for digest in digests
    ]
    assert evaluate_column_function(spark, keys.split_number, ids) == [
        int(digest[:8], 16) for digest in digests
    ]


def test_accident_uuid_is_null_for_null_id(spark):
    assert_function_outputs(
        spark,
        keys.accident_uuid,
        {None: None, "A-0": "b48d7092-63c4-5695-a8ce-37a1635f579d"},
    )


def test_parse_time_accepts_only_valid_timestamps(spark):
    invalid_inputs = ["", "2024-03-10", "0000-01-01 00:00:00"]
    invalid_inputs += [
        "2023-02-29 00:00:00",
        "2024-03-10 24:00:00",
        "2024-03-10 02:30:60",
    ]
    invalid_inputs += [
        "2024-03-10 02:30:00Z",
        "2024-03-10 02:30:00\n",
        " 2024-03-10 02:30:00",
        "2024-03-10 02:30:00.1234567890",
    ]
    valid_cases = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
        "2024-02-29T23:59:59.999999999": datetime(
            2024, 2, 29, 23, 59, 59, 999999, tzinfo=UTC
        ),
        "1500-01-01T00:00:00.5": datetime(1500, 1, 1, 0, 0, 0, 500000, tzinfo=UTC),
    }
    assert_function_outputs(
        spark, times.parse_time, valid_cases | dict.fromkeys([None, *invalid_inputs])
    )


@few_examples
@given(st.lists(st.datetimes(timezones=st.just(UTC)), min_size=20, max_size=40))
def test_timestamps_are_formatted_and_truncated_in_utc(spark, timestamps):
    # In the session time zone, the first falls in a DST gap and the second in a DST overlap.
    timestamps = [
        datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
        datetime(2024, 11, 3, 4, 45, 0, 120000, tzinfo=UTC),
        *timestamps,
    ]
    naive_timestamps = [ts.replace(tzinfo=None) for ts in timestamps]
    expected = {
        times.iso_text: [ts.isoformat() for ts in naive_timestamps],
        times.second_text: [ts.isoformat(" ", "seconds") for ts in naive_timestamps],
        times.utc_date: [ts.date() for ts in naive_timestamps],
        times.hour_start: [
            ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
        ],
    }
    for function, values in expected.items():
        assert (
            evaluate_column_function(spark, function, timestamps, "timestamp") == values
        )


def test_numeric_parsers_accept_only_finite_decimal_values(spark):
    invalid_inputs = [None, "", " ", ".", "NaN", "-inf", "Infinity", "1e999"]
    invalid_inputs += ["41,5", "38.2N", "1d", "1e", "0x1p3", "1\t", "1\n", "٣"]
    valid_cases = {
        "1": 1.0,
        " -2.5 ": -2.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E3": 1000.0,
        "1e-999": 0.0,
    }
    assert_function_outputs(
        spark, numbers.parse_number, valid_cases | dict.fromkeys(invalid_inputs)
    )
    integer_cases = {
        " +7 ": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "7.0": None,
        "1e2": None,
        "7L": None,
    }
    assert_function_outputs(spark, numbers.parse_integer, integer_cases)


def test_int_conversion_truncates_toward_zero_and_returns_null_on_overflow(spark):
    expected = {
        2.9: 2,
        -2.9: -2,
        2147483647.9: 2**31 - 1,
        -2147483648.9: -(2**31),
        2.0**31: None,
        -2147483649.0: None,
    }
    assert_function_outputs(spark, numbers.cut_to_int, expected, "double")
    assert (
        evaluate_column_function(
            spark, numbers.is_finite, [1e308, None, nan, inf, -inf], "double"
        )
        == [True] + [False] * 4
    )


def test_risk_band_lower_bounds_are_inclusive(spark):
    just_below = float(np.float32(0.7))
    expected = {
        0.0: "LOW",
        0.2999: "LOW",
        0.3: "MEDIUM",
        just_below: "MEDIUM",
        0.7: "HIGH",
        1.0: "HIGH",
        None: "ERROR",
    }
    assert_function_outputs(
        spark, lambda value: RiskPolicy().band(array(value)), expected, "double"
    )


def test_risk_policy_uses_configured_severities_and_unscorable_band(spark):
    policy = RiskPolicy(severities=(3, 4), unscorable_band=HIGH)
    probabilities = [[0.125, 0.375, 0.375, 0.125], None]
    assert evaluate_column_function(
        spark, policy.value, probabilities, "array<double>"
    ) == [0.5, 0.0]
    assert evaluate_column_function(
        spark, policy.band, probabilities, "array<double>"
    ) == ["MEDIUM", "HIGH"]
    assert evaluate_column_function(
        spark, likeliest_severity, probabilities, "array<double>"
    ) == [2, None]


@pytest.mark.parametrize(
    "settings", [{"severities": ()}, {"severities": (0,)}, {"medium_from": 0.8}]
)
def test_risk_policy_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        RiskPolicy(**settings)


nullable_text_strategy = st.none() | st.text()
coordinates = st.floats(allow_nan=False, allow_infinity=False)
severities = st.integers(-(2**31), 2**31 - 1)


@few_examples
@given(
    st.lists(
        st.tuples(
            nullable_text_strategy,
            nullable_text_strategy,
            coordinates,
            coordinates,
            severities,
            nullable_text_strategy,
        ),
        min_size=20,
    )
)
def test_message_encoding_round_trips(spark, messages):
    data_types = ["string", "string", "double", "double", "int", "string"]
    messages_df = create_small_dataframe(
        spark, messages, ", ".join(map(" ".join, zip(MESSAGE_COLUMNS, data_types)))
    )
    encoded_df = messages_df.select(encode_message().alias("payload"))
    field_names = ["id", "timestamp", "latitude", "longitude", "severity", "event_time"]
    assert [json.loads(row.payload) for row in encoded_df.collect()] == [
        dict(zip(field_names, message)) for message in messages
    ]
    assert_rows_equal(decode(encoded_df).select(MESSAGE_COLUMNS), messages)


def test_prediction_encoding_round_trips_without_precision_loss(spark):
    values = [0.0, 1e-300, 0.1 + 0.2]
    encoded = evaluate_column_function(
        spark, lambda value: encode_prediction(lit("LOW"), value), values, "double"
    )
    assert [json.loads(text) for text in encoded] == [
        {"category": "LOW", "value": value} for value in values
    ]


def test_malformed_payload_decodes_to_all_nulls(spark):
    # Synthetic, deliberately corrupted payloads: every proper prefix of a message whose second field has the wrong type.
    full_payload = b'{"id": "A-1", "latitude": "x", "longitude": -84.5, "unit": {"a": [1, "]"]}, "severity": 2}'
    payloads = [full_payload[:end] for end in range(len(full_payload))] + [
        b'{"id": "A-1" "severity": 2}',
        b'{"id": "A-1",}',
    ]
    decoded_df = decode(
        create_small_dataframe(spark, zip(payloads), "payload binary")
    ).select(MESSAGE_COLUMNS)
    assert_rows_equal(decoded_df, [(None,) * 6] * len(payloads))
