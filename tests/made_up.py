"""Small synthetic test tables that deliberately include malformed files, payloads and values."""

import csv
import io
import json
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

TIME = pa.timestamp("us", "UTC")
TEXT = pa.string()
DOUBLE = pa.float64()
INT = pa.int32()
LONG = pa.int64()
REPORT_FIELDS = {
    "accident_time": TIME,
    "latitude": DOUBLE,
    "longitude": DOUBLE,
    "actual_severity": INT,
    "event_time": TIME,
}
WEIGHT_SHAPES = {
    "lstm1_kernel": (2, 256),
    "lstm1_recurrent": (64, 256),
    "lstm1_bias": (256,),
    "lstm2_kernel": (64, 128),
    "lstm2_recurrent": (32, 128),
    "lstm2_bias": (128,),
    "dense_kernel": (32, 16),
    "dense_bias": (16,),
    "output_kernel": (16, 4),
    "output_bias": (4,),
}
SCHEMAS = {
    "accident_files": {"file_id": LONG, "file_name": TEXT, "file_bytes": pa.binary()},
    "accident_history": {
        "accident_id": TEXT,
        "start_time": TIME,
        "start_lat": DOUBLE,
        "start_lng": DOUBLE,
        "severity": INT,
        "description": TEXT,
    },
    "accident_messages": {"seq": LONG, "received_at": TIME, "payload": pa.binary()},
    "prediction_writes": {
        "write_seq": LONG,
        "accident_id": TEXT,
        "predicted_risk": TEXT,
        "risk_value": DOUBLE,
    }
    | REPORT_FIELDS,
    "stored_predictions": {"accident_uuid": TEXT, "predicted_risk": TEXT}
    | REPORT_FIELDS,
    "model_bundles": {"model_version": LONG, "released_at": TIME}
    | dict.fromkeys(("lat_min", "lat_max", "lng_min", "lng_max"), DOUBLE)
    | dict.fromkeys(WEIGHT_SHAPES, pa.list_(pa.float32())),
}

# The test session time zone has a DST transition on March 10.
START_TIME = datetime(2024, 3, 6, tzinfo=UTC)

# Large enough that consecutive sequence numbers collide when cast to double.
FIRST_SEQ = 2**60

HOT_ID = "A-1"
IDS = [
    *(f"A-{n}" for n in range(2, 60)),
    "a-1",
    "A-1 ",
    "É-1",
    "É-1",
    "\U0001f697",
    "Ａ",
    "None",
    "x" * 300,
]
BANDS = ["LOW", "MEDIUM", "HIGH", "HIGH", "ERROR"]
CSV_HEADER = ["ID", "Start_Time", "Start_Lat", "Start_Lng", "Severity"]

EDGE_CASE_LOCATIONS = [
    (0.0, 0.0),
    (-0.0, 0.0),
    (90.0, 10.0),
    (89.9996, -170.0),
    (12.0, 180.0),
    (12.0, -179.9995),
    (-33.5, 151.25),
    (999.0, -80.0),
    (40.0, -180.5),
    (nan, -80.0),
    (35.0, inf),
    (-inf, nan),
]

EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b"{}",
    b"null",
    b"not json",
    b"\xff\xfe\x00{",
    b'[{"id": "A-2", "latitude": 30, "longitude": -90, "severity": 2}]',
    b'{"id": "A-2", "latitude": 30, "longitude": -90, "severity": 2',
    b'{"id": "A-2", "latitude": "x", "longitude": -90, "sev',
    b'{"ID": "A-2", "latitude": 30, "longitude": -90, "severity": 2}',
    b'{"id": null, "latitude": 30, "longitude": -90, "severity": 2}',
    b'{"id": "", "latitude": 30, "longitude": -90, "severity": -7}',
    b'{"id": 77, "latitude": 30, "longitude": -90, "severity": 2, "unit": {"id": "U-1", "severity": [1]}}',
    b'{"id": "A-3", "latitude": "33.5", "longitude": -90, "severity": 2}',
    b'{"id": "A-3", "latitude": [33.5], "longitude": {"a": 1}, "severity": 2}',
    b'{"id": "A-3", "latitude": 33.5, "longitude": true, "severity": 2}',
    b'{"id": "A-3", "latitude": 33.5, "longitude": -90, "severity": 2.0}',
    b'{"id": "A-3", "latitude": 33.5, "longitude": -90, "severity": "2"}',
    b'{"id": "A-3", "latitude": 33.5, "longitude": -90, "severity": 30000000000}',
    b' {\n"severity":4,"longitude":-9e1,"latitude":3.1E1,"id":"A\\u002d4\\n"} ',
    b'{"timestamp": "2024-03-06 10:00:00"}',
]

EDGE_CASE_TIME_STRINGS = [
    None,
    "",
    "2024-02-30 10:00:00",
    "2024-03-06",
    "2024-03-06 24:00:00",
    "2024-03-06T10:00:00Z",
    "06/03/2024",
]
EDGE_CASE_TIME_STRINGS += [
    "0001-01-01 00:00:00",
    "1582-10-10T12:00:00.5",
    "9999-12-31 23:59:59.999999",
]

# Before the Unix epoch, inside the Julian-Gregorian cutover gap, and beyond the nanosecond timestamp range.
EXTREME_TIMESTAMPS = [
    datetime(year, 10, 10, 0, 20, 0, 500_000, tzinfo=UTC) for year in (1969, 1582, 2400)
]


def write_dataset(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as Parquet and return the directory path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row, strict=True)) for row in rows],
        pa.schema(SCHEMAS[name]),
    )


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build shuffled, skewed tables: a third of each log shares one accident ID, a third of reports one location."""
    rng = Random(7)
    tables = {
        "accident_files": _files(rng),
        "accident_history": _make_history_rows(rng),
        "accident_messages": _make_message_rows(rng),
        "prediction_writes": _make_write_rows(rng),
        "stored_predictions": _stored(rng),
        "model_bundles": make_model_bundles(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def make_training_tables() -> dict[str, list[tuple]]:
    """Extend the edge-case tables with thousands of accidents whose severity mostly depends on location."""
    rng = Random(11)

    def generate_accidents(prefix: str, count: int) -> Iterator[tuple]:
        for n in range(count):
            latitude = round(rng.uniform(26, 48), 5)
            longitude = round(rng.uniform(-123, -71), 5)
            severity = (
                1
                if longitude < -112
                else (
                    3
                    if latitude > 41
                    else 4 if longitude > -82 and latitude < 33 else 2
                )
            )
            yield f"{prefix}-{n}", latitude, longitude, (
                severity if rng.random() < 0.9 else rng.randint(1, 3)
            )

    tables = make_edge_case_tables()
    tables["accident_history"] += [
        (accident_id, START_TIME, *rest, None)
        for accident_id, *rest in generate_accidents("past", 3000)
    ]
    tables["accident_messages"] += [
        (n, START_TIME, payload(*row))
        for n, row in enumerate(generate_accidents("sent", 3000))
    ]
    csv_rows = [
        [accident_id, "", *rest]
        for accident_id, *rest in generate_accidents("filed", 3000)
    ]
    tables["accident_files"] += [
        (1, "learnable.csv", to_csv_bytes([CSV_HEADER, *csv_rows]))
    ]
    return tables


def make_model_bundles() -> list[tuple]:
    """Build random models covering all three risk bands. Version 5 has a constant latitude and predates version 2."""
    releases = [(9, 4, 25.0, 49.0), (2, 2, 26.0, 48.0), (5, 1, 30.0, 30.0)]
    return [
        (
            version,
            START_TIME + timedelta(days),
            lat_min,
            lat_max,
            -125.0,
            -67.0,
            *(array.ravel() for array in weights(version)),
        )
        for version, days, lat_min, lat_max in releases
    ]


def weights(seed: int) -> list[np.ndarray]:
    rng = np.random.default_rng(seed)
    stddevs = {
        "lstm1_kernel": 4,
        "lstm1_bias": 2,
        "lstm2_kernel": 1,
        "dense_kernel": 0.7,
        "output_kernel": 0.7,
    }
    return [
        rng.normal(0, stddevs.get(name, 0.1), shape).astype(np.float32)
        for name, shape in WEIGHT_SHAPES.items()
    ]


def to_csv_bytes(rows: list[list], encoding: str = "utf-8", **dialect) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, **({"lineterminator": "\n"} | dialect)).writerows(rows)
    return buffer.getvalue().encode(encoding)


def payload(
    accident_id: str | None,
    latitude: float,
    longitude: float,
    severity: int,
    **time_fields: str | None,
) -> bytes:
    fields = {
        "id": accident_id,
        "latitude": latitude,
        "longitude": longitude,
        "severity": severity,
    }
    return json.dumps(fields | time_fields).encode()


def to_uuid(accident_id: str) -> str:
    return str(uuid.uuid5(uuid.NAMESPACE_DNS, accident_id))


def _random_id(rng: Random) -> str:
    return HOT_ID if rng.random() < 1 / 3 else rng.choice(IDS)


def _random_location(rng: Random) -> tuple[float, float]:
    draw = rng.random()
    if draw < 1 / 3:
        return 40.0, -100.0
    if draw < 0.5:
        return round(40 + rng.uniform(-0.003, 0.003), 4), round(
            -100 + rng.uniform(-0.003, 0.003), 4
        )
    if draw < 0.65:
        return rng.choice(EDGE_CASE_LOCATIONS)
    return float(rng.randrange(26, 49, 2)), float(rng.randrange(-124, -68, 7))


def _random_severity(rng: Random) -> int:
    return rng.choice([1, 1, 2, 2, 2, 3, 3, 4, 0, 9])


def _random_timestamp(rng: Random, days: int = 6) -> datetime | None:
    timestamp = START_TIME + timedelta(
        days=rng.randrange(days), minutes=5 * rng.randrange(72)
    )
    edge_cases = [
        timestamp + timedelta(microseconds=120),
        timestamp - timedelta(days=400),
        rng.choice(EXTREME_TIMESTAMPS),
        None,
    ]
    return rng.choice([timestamp] * 6 + edge_cases)


def _random_time_string(rng: Random) -> str | None:
    timestamp = _random_timestamp(rng)
    if timestamp is None:
        return rng.choice(EDGE_CASE_TIME_STRINGS)
    return timestamp.strftime(
        rng.choice(
            ["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S.%f", "%Y-%m-%d %H:%M:%S.%f999"]
        )
    )


def _files(rng: Random) -> list[tuple]:
    def make_records(count: int, ids: list[str] = IDS) -> list[list]:
        return [
            [
                rng.choice(ids),
                _random_time_string(rng),
                *_random_location(rng),
                _random_severity(rng),
            ]
            for _ in range(count)
        ]

    edge_case_rows = [
        ["", "", " 31.5 ", "-9e1", "2.9"],
        ["B-1", "", "+.5", "5.", "-0.9"],
        ["B-2", "x", "41,5", "", "2"],
        ["B-3", "x", "38.2", "38.2N", ""],
        ["B-4", "x", "1", "1", "30000000000"],
        ["B-5", "x", "1e999", "0x10", "1d"],
        ["B-6", "x", "1", "1", "2147483647.9", "surplus"],
        ["B-7", "x", "1", "1", "٣"],
        ["B-8", "x", "1\t", "1", "1"],
        ['B,"9"\r\nend\\', "x", "1", "1", "1"],
        ["B-10"],
    ]
    note = 'Lane "2" shut,\n\nback\\slash'
    wide_rows = [
        [row[4], note, row[0], row[3], "", row[2], 2**63 * (row[4] == 9), row[1]]
        for row in make_records(20)
    ]
    contents = [
        to_csv_bytes([CSV_HEADER, *make_records(90)]),
        to_csv_bytes(
            [CSV_HEADER, *make_records(10), *edge_case_rows],
            "utf-8-sig",
            lineterminator="\r\n",
        ),
        to_csv_bytes(
            [CSV_HEADER, *make_records(5, ["É-1", "Ã©"]), ["é", "", 1, 1, 1]],
            "latin-1",
            quoting=csv.QUOTE_ALL,
        ),
        to_csv_bytes(
            [
                [
                    "Severity",
                    "Note",
                    "ID",
                    "Start_Lng",
                    "",
                    "Start_Lat",
                    "Big",
                    "Start_Time",
                ],
                *wide_rows,
            ]
        ),
        b"\n\r\n"
        + to_csv_bytes([CSV_HEADER, [], *make_records(2), [], [""]])
        + b"A-2,,30,-90,3",
        to_csv_bytes([["id", *CSV_HEADER[1:4]], *make_records(3)]),
        to_csv_bytes([CSV_HEADER]),
        b"",
    ]
    return [
        (2**40 + 100 * n, f"export-{n}.csv", content)
        for n, content in enumerate([*contents, contents[3]])
    ]


def _make_history_rows(rng: Random) -> list[tuple]:
    ids = [*IDS, *(f"H-{n}" for n in range(300)), *[HOT_ID] * 20, *[None] * 20]
    rows = [
        (
            rng.choice(ids),
            _random_timestamp(rng, 2),
            *_random_location(rng),
            _random_severity(rng),
            rng.choice(["a", "b", None]),
        )
        for _ in range(400)
    ]
    corridor = [
        (
            f"C-{n}",
            START_TIME + timedelta(minutes=10 * n),
            35 + n / 1000,
            -90.0,
            3,
            None,
        )
        for n in range(80)
    ]
    return [
        *rows,
        *rows[:30],
        *corridor,
        (None,) * 6,
        (None,) * 6,
        ("N-1", START_TIME, None, -90.0, None, ""),
    ]


def _make_message_rows(rng: Random) -> list[tuple]:
    def make_time_fields() -> dict[str, str | None]:
        return {
            "timestamp": _random_time_string(rng),
            "event_time": _random_time_string(rng),
        }

    payloads = [
        payload(
            _random_id(rng),
            *_random_location(rng),
            _random_severity(rng),
            **make_time_fields(),
        )
        for _ in range(200)
    ]
    payloads += [
        payload("lost", *location, 2, **make_time_fields())
        for location in [*EDGE_CASE_LOCATIONS, (40.0, -100.0), (28.0, -75.0)]
    ]
    payloads += [*EDGE_CASE_PAYLOADS, *payloads[:15]]
    rng.shuffle(payloads)
    offsets = sorted(rng.sample(range(300), len(payloads) - 1)) + [2**59]
    return [
        (
            FIRST_SEQ + offset,
            START_TIME + timedelta(minutes=30 * n + rng.randrange(-90, 90, 30)),
            content,
        )
        for n, (offset, content) in enumerate(zip(offsets, payloads))
    ]


def _random_report(rng: Random) -> tuple:
    return (
        _random_timestamp(rng, 3),
        *_random_location(rng),
        _random_severity(rng),
        _random_timestamp(rng),
    )


def _make_write_rows(rng: Random) -> list[tuple]:
    risk_values = [0.0, 0.05, 0.1, 0.3, 0.3, 0.55, 0.7, 0.7, 0.95, 1.0, 1.5, nan, None]
    rows = [
        (
            FIRST_SEQ + 97 * n,
            _random_id(rng),
            rng.choice(BANDS),
            rng.choice(risk_values),
            *_random_report(rng),
        )
        for n in range(300)
    ]
    return [*rows, *rows[::9], *[rows[150]] * 120]


def _stored(rng: Random) -> list[tuple]:
    keys = {(to_uuid(rng.choice(IDS[::2])), rng.choice(BANDS)) for _ in range(90)}
    return [(*key, *_random_report(rng)) for key in sorted(keys)]
