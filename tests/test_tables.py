import json
import os
import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from roadband import workspace
from roadband.jobs import tables
from roadband.reports import serving
from roadband.sources import catalog, keyed_table
from roadband.sources.dataset import Dataset
from roadband.sources.folders import BatchOutput
from roadband.sources.keyed_table import CompactionReport, KeyedTable
from roadband.sources.predictions import (
    BAND_KEYED_LAYOUT,
    ID_KEYED_LAYOUT,
    band_keyed,
    id_keyed,
    open_table,
)
from tests.compare import assert_rows_equal, rows
from tests.made_up import FIRST_SEQ


@pytest.fixture(scope="module")
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


def select_layout_columns(df, layout=ID_KEYED_LAYOUT):
    return df.select(layout.columns)


def accidents(spark, ids: range, base_seq: int, severity: int):
    """Return a DataFrame with one synthetic write per accident ID."""
    records = [
        {
            "accident_id": f"A-{n}",
            "write_seq": base_seq + n,
            "actual_severity": severity,
        }
        for n in ids
    ]
    return workspace.create_small_dataframe(spark, records, ID_KEYED_LAYOUT.schema)


def test_handles_late_and_duplicate_upserts_across_compaction(spark, data, tmp_path):
    is_early = col("write_seq") < FIRST_SEQ + 15_000
    table = KeyedTable(spark, tmp_path, ID_KEYED_LAYOUT).create()
    assert table.read().count() == 0

    table.upsert(data.writes.where(~is_early), "log", 0)
    snapshot_df = table.read()
    table.upsert(data.writes.where(is_early), "log", 1)
    report = table.compact(spare_readers=True)
    assert len(table.read().inputFiles()) == report.files_after < report.files_before
    table.upsert(data.writes.where(is_early), "log", 2)

    assert_rows_equal(
        select_layout_columns(open_table(spark, tmp_path).read()), id_keyed(data.writes)
    )
    assert_rows_equal(
        select_layout_columns(snapshot_df), id_keyed(data.writes.where(~is_early))
    )


def test_compaction_merges_files_and_preserves_dataframe_and_sql_results(
    spark, tmp_path
):
    table = KeyedTable(spark, tmp_path / "by_id", ID_KEYED_LAYOUT).create()
    for batch_no in range(100):
        table.upsert(
            accidents(spark, range(batch_no % 7, 9), 10 * batch_no, batch_no).coalesce(
                1
            ),
            "scorer",
            batch_no,
        )
    tables.create_tables(spark, "compacted", str(tmp_path))
    expected = table.read().toArrow()
    assert_rows_equal(spark.table("compacted.predictions_by_id"), expected)

    assert tables.compact(spark, tmp_path / "by_id") == CompactionReport(100, 1, [])
    assert len(list(tmp_path.rglob("*.parquet"))) == 1
    assert spark.sql("SHOW PARTITIONS compacted.predictions_by_id_batches").isEmpty()
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(spark.table("compacted.predictions_by_id"), expected)

    table.upsert(accidents(spark, range(1), 0, -1))
    for df in (table.read(), spark.table("compacted.predictions_by_id")):
        assert (
            len(df.inputFiles()) == 2
            and serving.get_latest_rows(df, 1).first().actual_severity == -1
        )


def test_compaction_preserves_data_on_failure_and_concurrent_upsert(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, tmp_path, ID_KEYED_LAYOUT).create()
    original_write_buckets = catalog.write_buckets
    table.upsert(accidents(spark, range(3), 0, 1), "scorer", 0)

    def set_post_write_hook(hook):
        monkeypatch.setattr(
            catalog,
            "write_buckets",
            lambda *args: original_write_buckets(*args) or hook(),
        )

    set_post_write_hook(lambda: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        tables.compact(spark, tmp_path)
    assert rows(table.read().select("actual_severity")) == [(1,)] * 3

    set_post_write_hook(
        lambda: table.upsert(accidents(spark, range(2, 4), 10, 2), "scorer", 1)
    )
    tables.compact(spark, tmp_path)
    assert rows(table.read().select("actual_severity")) == [(1,), (1,), (2,), (2,)]


def test_compaction_marks_files_from_earlier_runs_expirable_without_deleting_them(
    spark, tmp_path
):
    original_table = KeyedTable(spark, tmp_path / "original", ID_KEYED_LAYOUT).create()
    for severity in (1, 2):
        original_table.upsert(accidents(spark, range(3), 0, severity))
    copy_path = shutil.copytree(tmp_path / "original", tmp_path / "copy")

    report = tables.compact(spark, copy_path)
    assert (
        report.expirable == sorted(map(str, copy_path.glob("batches/*/*/*")))
        and len(report.expirable) == 2
    )
    compacted_df = open_table(spark, copy_path).read()
    assert rows(compacted_df.select("actual_severity")) == [
        (2,)
    ] * 3 and "/batches/" not in "".join(compacted_df.inputFiles())


def test_compacted_table_uses_bucketed_joins_and_bucket_pruning(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 8000)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    table = KeyedTable(session, tmp_path, ID_KEYED_LAYOUT).create()
    table.upsert(accidents(session, range(5000), 0, 1))
    num_buckets = table.compact().files_after
    table.upsert(accidents(session, range(4999, 5001), 0, 2))
    assert rows(table.read().groupBy("actual_severity").count()) == [(1, 4999), (2, 2)]
    for file in tmp_path.glob("compacted/*/*.parquet"):
        ids = pq.read_table(file)["accident_id"].to_pylist()
        assert ids == sorted(ids)

    table.read().explain()
    compacted_subplans = re.findall(
        r"SortMergeJoin(.*?FileScan.*?)\n", capsys.readouterr().out, re.DOTALL
    )
    assert len(compacted_subplans) == 2 and all(
        "Bucketed: true" in plan and "Exchange" not in plan
        for plan in compacted_subplans
    )

    matched_df = table.lookup(accidents(session, range(4998, 5000), 0, 0))
    matched_df.explain()
    assert num_buckets > 2 and re.search(
        f"SelectedBucketsCount: [12] out of {num_buckets}", capsys.readouterr().out
    )
    assert rows(matched_df.select("accident_id", "actual_severity")) == [
        ("A-4998", 1),
        ("A-4999", 2),
    ]


def test_sql_view_uses_bucketed_joins_and_bucket_pruning(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 8000)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    table = tables.create_tables(session, "in_place", str(tmp_path))["by_id"]
    table.upsert(accidents(session, range(5000), 0, 1))
    num_buckets = table.compact().files_after
    table.upsert(accidents(session, range(4999, 5001), 0, 2))
    view_df = session.table("in_place.predictions_by_id")

    view_df.explain()
    compacted_subplans = re.findall(
        r"SortMergeJoin(.*?FileScan.*?)\n", capsys.readouterr().out, re.DOTALL
    )
    assert len(compacted_subplans) == 2 and all(
        "Bucketed: true" in plan and "Exchange" not in plan
        for plan in compacted_subplans
    )
    view_df.where("accident_id = 'A-7'").explain()
    assert f"SelectedBucketsCount: 1 out of {num_buckets}" in capsys.readouterr().out

    snapshot_df = table.read()
    table.upsert(accidents(session, range(3), 0, 3))
    assert_rows_equal(view_df, snapshot_df)
    assert_rows_equal(session.table("in_place.predictions_by_id"), table.read())


def test_migration_is_idempotent_and_quarantines_unmatched_rows(spark, data, tmp_path):
    table = KeyedTable(spark, tmp_path / "by-id", ID_KEYED_LAYOUT).create()
    ids_df = data.writes.where("write_seq % 7 = 0")
    for _ in range(2):
        report_df = tables.migrate_to_id_keyed(
            data.stored, ids_df, table, f"{tmp_path}/unmatched"
        )
    migrated_df = report_df.where("outcome = 'migrated'").select(
        "accident_id", "predicted_risk", lit(None)
    )
    assert_rows_equal(
        table.read().select("accident_id", "predicted_risk", "risk_value"), migrated_df
    )
    quarantined_count = (
        spark.read.option("recursiveFileLookup", True)
        .parquet(f"{tmp_path}/unmatched")
        .count()
    )
    (unmatched_count,) = (
        report_df.where("outcome = 'unmatched'").agg(F.sum("stored_rows")).first()
    )
    assert 0 < quarantined_count == unmatched_count < data.stored.count()


def test_table_layout_cannot_change_after_creation(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, tmp_path / "table", BAND_KEYED_LAYOUT).read()
    KeyedTable(spark, tmp_path / "table", BAND_KEYED_LAYOUT).create()
    with pytest.raises(ValueError, match="layout"):
        KeyedTable(spark, tmp_path / "table", ID_KEYED_LAYOUT).create()


def test_rerunning_create_tables_preserves_rows_in_sql_views(spark, data, tmp_path):
    tables.apply_write_log(
        data.writes, *tables.create_tables(spark, "kept", str(tmp_path)).values()
    )
    reopened_tables = tables.create_tables(spark, "kept", str(tmp_path))
    tables.import_legacy_table(data.stored, reopened_tables["by_band"])

    assert_rows_equal(
        select_layout_columns(spark.table("kept.predictions_by_id")),
        id_keyed(data.writes),
    )
    merged_df = tables.merge_writes(data.stored, data.writes, f"{tmp_path}/merged")
    assert_rows_equal(
        select_layout_columns(
            spark.table("kept.predictions_by_band"), BAND_KEYED_LAYOUT
        ).drop("write_seq"),
        merged_df.drop("outcome"),
    )


def test_create_tables_resolves_relative_paths(spark, data, tmp_path):
    tables.apply_write_log(
        data.writes,
        tables.create_tables(spark, "relative", os.path.relpath(tmp_path))["by_id"],
    )
    assert_rows_equal(
        select_layout_columns(spark.table("relative.predictions_by_id")),
        id_keyed(data.writes),
    )


def test_merge_writes_is_idempotent(data, tmp_path):
    merged_df = tables.merge_writes(data.stored, data.writes, f"{tmp_path}/once").drop(
        "outcome"
    )
    assert_rows_equal(
        tables.merge_writes(merged_df, data.writes, f"{tmp_path}/twice").drop(
            "outcome"
        ),
        merged_df,
    )


def test_rescore_is_idempotent(spark, data, model, tmp_path):
    tables.rescore(data.stored, model, f"{tmp_path}/once")
    rescored_df = spark.read.parquet(f"{tmp_path}/once")
    rerun_report_df = tables.rescore(rescored_df, model, f"{tmp_path}/twice")
    assert (
        rerun_report_df.where("removed_rows > 0 OR old_risk != predicted_risk").count()
        == 0
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/twice"), rescored_df)
    assert (
        rescored_df.drop("predicted_risk")
        .exceptAll(data.stored.drop("predicted_risk"))
        .count()
        == 0
    )


def test_snapshot_files_are_sorted_with_disjoint_key_ranges(data, tmp_path):
    exported_df = tables.export_snapshot(
        data.stored, f"{tmp_path}/snapshot", file_rows=4
    )
    expected = []
    for partition_dir in Path(tmp_path, "snapshot").glob("predicted_risk=*"):
        uuids_by_file = sorted(
            pq.read_table(file)["accident_uuid"].to_pylist()
            for file in partition_dir.glob("*.parquet")
        )
        uuids = [uuid for file_uuids in uuids_by_file for uuid in file_uuids]
        assert len(uuids_by_file) > 1 and uuids == sorted(uuids)
        expected += [
            (partition_dir.name.split("=")[1], uuid, row_no)
            for row_no, uuid in enumerate(uuids, 1)
        ]
    assert_rows_equal(
        exported_df.select("predicted_risk", "accident_uuid", "row_no"), expected
    )


def test_pagination_returns_each_accident_once(data):
    predictions_df = id_keyed(data.writes)
    seen_ids = []
    cursor = ""
    while page := serving.get_page_after(predictions_df, cursor, count=30).collect():
        seen_ids += [(row.accident_id,) for row in page]
        cursor = page[-1].key_hash
    assert_rows_equal(seen_ids, predictions_df.select("accident_id"))


def test_band_counts_differ_by_layout_when_accident_changes_band(spark, data):
    writes = [(1, "a", "LOW"), (2, "b", "HIGH"), (3, "a", "LOW"), (4, "a", "HIGH")]
    records = [
        dict(zip(("write_seq", "accident_id", "predicted_risk"), write))
        for write in writes
    ]
    writes_df = workspace.create_small_dataframe(
        spark, records, data.writes.schema.toDDL()
    )
    counts = [
        json.loads(serving.band_counts_json(apply_layout(writes_df)).first().stats_json)
        for apply_layout in (band_keyed, id_keyed)
    ]
    assert counts == [{"HIGH": 2, "LOW": 1}, {"HIGH": 2}]


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path):
    output = BatchOutput(spark, tmp_path, "id bigint")
    with pytest.raises(Exception, match="disk full"):
        output.write(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('disk full')) AS id"),
            0,
        )
    assert rows(output.read()) == []
    for _ in range(2):
        output.write(spark.range(2), 0)
    assert rows(output.read()) == [(0, 0), (1, 0)]


def test_store_fails_if_path_exists(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        workspace.store(spark.range(1), str(tmp_path))


def test_intermediate_tables_use_shared_storage(spark, monkeypatch):
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert workspace.new_scratch_path(spark, "test").startswith(shared_dir)

    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.some.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert workspace.materialize(spark.range(3), "test").size == 3
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        workspace.new_scratch_path(spark, "test")


@pytest.mark.parametrize(
    ("layout", "kept"),
    [(BAND_KEYED_LAYOUT, [2, 3, 5, 6, None]), (ID_KEYED_LAYOUT, [3, 5, 6, None])],
)
def test_apply_write_log_keeps_latest_write_per_key_with_one_shuffle(
    spark, data, tmp_path, monkeypatch, capsys, layout, kept
):
    # Synthetic writes: a duplicate, a band change, null and empty IDs, a null band, and a null write_seq (only its key is retained).
    writes = [
        (1, "a", "LOW", 1),
        (2, "a", "LOW", 2),
        (2, "a", "LOW", 2),
        (3, "a", "HIGH", 3),
    ]
    writes += [
        (4, None, "LOW", 4),
        (5, None, "LOW", 5),
        (6, "", None, 6),
        (None, "b", "LOW", 7),
    ]
    records = [
        dict(
            zip(
                ("write_seq", "accident_id", "predicted_risk", "actual_severity"), write
            )
        )
        for write in writes
    ]
    table = KeyedTable(spark, tmp_path, layout).create()
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: writer._df.explain() or original_parquet(writer, path),
    )

    tables.apply_write_log(
        workspace.create_small_dataframe(spark, records, data.writes.schema.toDDL()),
        table,
    )
    assert rows(table.read().select("actual_severity")) == list(zip(kept))
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("partial_max_by(latitude") == 1
