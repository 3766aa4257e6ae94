import json
from math import ceil
from pathlib import Path

import numpy as np
import pytest

from roadband.cli import main
from tests.made_up import CSV_HEADER, to_csv_bytes, to_uuid, weights


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        exit_code = main([str(arg) for arg in args], spark)
        output = capsys.readouterr()
        response = json.loads(
            output.out if exit_code == 0 else output.err.splitlines()[-1]
        )
        assert response["status"] == ("success" if exit_code == 0 else "error")
        return response.get("data", response.get("message"))

    return run_command


def test_end_to_end_from_csv_to_serving(run, tmp_path):
    landing_dir, log, models, table = (
        tmp_path / name for name in ("drop", "log", "models", "table")
    )
    landing_dir.mkdir()
    records = [
        [f"A-{n}", f"2021-05-01 13:59:{n:02}", 30 + n / 4, -90, 1 + (n > 20)]
        for n in range(40)
    ]
    (landing_dir / "accidents.csv").write_bytes(
        to_csv_bytes([CSV_HEADER, *records], "utf-8-sig")
    )

    report = run(
        "train", landing_dir, models, "--epochs", 2, "--widths", 8, 4, "--batch-rows", 5
    )
    assert [epoch["batches"] for epoch in report["epochs"]] == [
        ceil(report["train_rows"] / 5)
    ] * 2
    assert report["epochs"][-1]["test_loss"] == pytest.approx(report["loss"])
    assert (
        report["train_rows"] + report["test_rows"] == 40
        and report["model_version"] == 1
    )
    assert (
        json.loads(Path(report["path"], "_report.json").read_text()).items()
        <= report.items()
    )
    assert run("publish", landing_dir, log, tmp_path / "audit")["messages"] == 40
    run(
        "score",
        log,
        models,
        table,
        tmp_path / "scorer",
        "--once",
        "--write-log",
        tmp_path / "writes",
    )
    assert run("compact", table) == {
        "files_before": 1,
        "files_after": 1,
        "expirable": [],
    }
    hourly_counts = run(
        "follow", "hourly-counts", tmp_path / "writes", tmp_path / "hourly", "--once"
    )
    assert sum(hour["accidents"] for hour in hourly_counts) == 40
    sink_args = "--format", "json", "--option", "path", tmp_path / "store"
    run("deliver", log, models, tmp_path / "sender", *sink_args, "--once")
    assert (
        sum(
            len(file.read_text().splitlines())
            for file in tmp_path.glob("store/*/*.json")
        )
        == 40
    )

    assert sum(run("serve", table, "stats").values()) == 40
    latest = run("serve", table, "latest")[0]
    assert (latest["accident_uuid"], latest["accident_time_text"]) == (
        to_uuid("A-39"),
        "2021-05-01T13:59:39",
    )
    assert {row["panel"] for row in run("serve", table, "dashboard")} == {
        "map",
        "preview",
        "shares",
    }
    assert "keyed by id" in run("serve", table, "page")
    assert (
        sum(
            hour["messages"]
            for hour in run("follow", "log-health", log, tmp_path / "health", "--once")
        )
        == 40
    )


def test_imports_existing_weights_and_tables(run, odd_dir, tmp_path):
    np.savez(tmp_path / "weights.npz", *weights(1))
    assert run(
        "import-model",
        tmp_path / "weights.npz",
        tmp_path / "models",
        "--bounds",
        25,
        49,
        -125,
        -67,
    )["path"]
    stored_path = f"{odd_dir}/stored_predictions.parquet"
    writes_path = f"{odd_dir}/prediction_writes.parquet"
    paths = run(
        "set-up",
        "taken_over",
        tmp_path / "tables",
        "--stored",
        stored_path,
        "--writes",
        writes_path,
    )
    page = run("serve", paths["by_id"], "page")
    assert run("serve", paths["by_id"], "page", "--cursor", page[0]["key_hash"])[
        0
    ] == page[1] | {"row_no": 1}


def test_audits_and_replays_missing_accidents(run, odd_dir, models, tmp_path):
    log = f"{odd_dir}/accident_messages.parquet"
    table = tmp_path / "table"
    missing_path = tmp_path / "unstored"
    run(
        "score",
        log,
        models,
        table,
        tmp_path / "scorer",
        "--once",
        "--stop-after",
        3,
        "--model-version",
        2,
    )
    assert sum(run("serve", table, "stats").values()) <= 3
    run("load", f"{odd_dir}/prediction_writes.parquet", table)

    assert run("audit", log, table, missing_path)["accidents"] > 0
    first, second = (run("replay", missing_path, log, models, table) for _ in range(2))
    assert second == {"kept": first["kept"], "updated": first["inserted"]}
    assert run("audit", log, table, tmp_path / "still-unstored")["accidents"] == 0


def test_predefined_query_prints_or_writes_results(run, odd_dir, tmp_path):
    assert len(run("run", "first_rows_by_key", odd_dir)) == 20
    assert (
        run("run", "first_rows_by_key", odd_dir, "--output", tmp_path / "rows")["rows"]
        == 50
    )


def test_reports_missing_inputs_and_options(run, tmp_path):
    assert "no folder of CSV files" in run(
        "publish", tmp_path / "nowhere", tmp_path / "log", tmp_path / "audit"
    )
    assert "needs --models" in run(
        "follow", "latest-points", tmp_path / "log", tmp_path / "work"
    )
    assert not list(tmp_path.iterdir())
