"""Compare the CSV readers with Python's csv module. All files are synthetic, and many are deliberately malformed."""

import csv
import io
import os
from random import Random

import pytest
from pyspark.sql.functions import array_join, lit, substring_index

from roadband.sources.csv_files import (
    DropFolder,
    field_at,
    open_deliveries,
    parse_binary_files,
    build_skipped_file_records,
    read_records_from_paths,
)
from roadband.sources.records import validate_records, rejects
from tests.compare import assert_rows_equal
from tests.made_up import CSV_HEADER, to_arrow_table, to_csv_bytes

NUM_FIELDS = 5


@pytest.fixture(scope="module")
def contents() -> dict[str, bytes]:
    rng = Random(3)

    def generate_rows(num_rows: int) -> list[list[str]]:
        def generate_field() -> str:
            return "".join(
                rng.choices(
                    ["a", "é", " ", ",", '"', "\n", "\r\n", "\\"], k=rng.randrange(6)
                )
            )

        return [CSV_HEADER] + [
            [generate_field() for _ in range(rng.randrange(NUM_FIELDS + 2))]
            for _ in range(num_rows)
        ]

    return {
        "plain.csv": to_csv_bytes(generate_rows(300)),
        "with mark [1] + {2} 100%.csv": to_csv_bytes(
            generate_rows(200), "utf-8-sig", lineterminator="\r\n"
        ),
        "latin.csv": to_csv_bytes(generate_rows(200), "latin-1", quoting=csv.QUOTE_ALL),
        "late-bad-byte.csv": to_csv_bytes(generate_rows(100)) + b"\xe9,last",
        "latin-that-looks-marked.csv": b"\xef\xbb\xbf"
        + to_csv_bytes(generate_rows(300), "latin-1"),
        "latin-with-only-a-mark-first.csv": b"\xef\xbb\xbf\n"
        + to_csv_bytes(generate_rows(20), "latin-1"),
        "stray-quote.csv": to_csv_bytes([CSV_HEADER])
        + b'a,5" tall,c\n"x\ny",z\n' * 40
        + b"d,e\n",
        "long-field.csv": to_csv_bytes(
            [CSV_HEADER, ["line\n" * 9000, '""' * 9000], ["after"]]
        ),
        "header-of-many-lines.csv": b"\n" * 90
        + to_csv_bytes([["a\n\n\n\n\nb", "c"], ["1", "2"]]),
        "blank-lines.csv": b"\n\r\n" * 40,
        "empty.csv": b"",
    }


def build_expected_rows(contents: dict[str, bytes]) -> list[tuple]:
    expected = []
    for name, content in contents.items():
        try:
            encoding, text = "UTF-8", content.decode("utf-8-sig")
        except UnicodeDecodeError:
            encoding, text = "ISO-8859-1", content.decode("latin-1")
        records = [
            record for record in csv.reader(io.StringIO(text, newline="")) if record
        ] or [[]]
        for record_no, record in enumerate(records):
            fields = [
                value or None for value in (record + [""] * NUM_FIELDS)[:NUM_FIELDS]
            ]
            expected.append((name, encoding, ",".join(records[0]), record_no, *fields))
    return expected


def select_actual_rows(records_df):
    basename = substring_index("file_name", "/", -1)
    fields = (field_at(lit(position)) for position in range(NUM_FIELDS))
    return records_df.select(
        basename, "encoding", array_join("header", ","), "record_no", *fields
    )


@pytest.fixture(scope="module")
def folder(contents, tmp_path_factory):
    path = tmp_path_factory.mktemp("drop")
    for name, content in contents.items():
        (path / name).write_bytes(content)
    return str(path)


def test_parses_csv_files_from_binary_table(spark, contents):
    files_df = spark.createDataFrame(
        to_arrow_table(
            "accident_files", [(n, *file) for n, file in enumerate(contents.items())]
        )
    )
    assert_rows_equal(
        select_actual_rows(parse_binary_files(files_df)), build_expected_rows(contents)
    )


def test_reads_csv_files_from_folder(spark, contents, folder):
    assert_rows_equal(
        select_actual_rows(open_deliveries(spark, folder).records()),
        build_expected_rows(contents),
    )


@pytest.mark.parametrize("lines_per_chunk", [3, 10_000])
def test_chunked_read_handles_boundaries_inside_quoted_fields(
    spark, contents, folder, lines_per_chunk
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", lines_per_chunk)
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    skipped_df = build_skipped_file_records(DropFolder(session, folder).passed_over())
    records_df = read_records_from_paths(
        session, [folder], one_task_bytes=100
    ).unionByName(skipped_df)
    assert_rows_equal(select_actual_rows(records_df), build_expected_rows(contents))


@pytest.mark.parametrize("one_task_bytes", [10, 1 << 20], ids=["in chunks", "whole"])
def test_rejects_file_with_unclosed_quote_regardless_of_size(
    spark, tmp_path, one_task_bytes
):
    header = to_csv_bytes([CSV_HEADER])
    records = to_csv_bytes([["A-1", "", 30, -90, 2]] * 200)
    files = {
        "stray.csv": header + records + b'A-2,"never closed,1,1,1\n' + records,
        "cut-off.csv": header + records + b'"A-""3',
        "open-header.csv": b'"' + header + records,
        "sound.csv": header + b'"A-\n4",,1,1,1\n' + records + b'A-5,,1,1,"1"',
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)

    validated_df = validate_records(
        read_records_from_paths(session, [str(tmp_path)], one_task_bytes)
    ).cache()
    name = substring_index("file_name", "/", -1)
    expected_rejects = [
        (file, 0, "unclosed_quote") for file in files if file != "sound.csv"
    ]
    assert_rows_equal(
        rejects(validated_df).select(name, "record_no", "reason"), expected_rejects
    )
    assert_rows_equal(
        validated_df.where("record_no > 0").groupBy(name, "valid").count(),
        [("sound.csv", True, 202)],
    )


def test_file_ids_increase_with_modification_time(spark, tmp_path):
    for name, mtime in {"b.csv": 1000, "a.csv": 2000}.items():
        (tmp_path / name).write_bytes(to_csv_bytes([CSV_HEADER]))
        os.utime(tmp_path / name, (mtime, mtime))
    files = DropFolder(spark, tmp_path).records().orderBy("file_id").collect()
    assert [file.file_name for file in files] == [
        f"{tmp_path}/b.csv",
        f"{tmp_path}/a.csv",
    ]


@pytest.mark.parametrize("name", ["nowhere", "nowhere.parquet"])
def test_missing_input_raises_file_not_found(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError):
        open_deliveries(spark, tmp_path / name)
