"""Check the physical plan properties that queries rely on to run at scale."""

import re

import pytest

from roadband.cli import get_query_registry


@pytest.fixture
def plan(spark, odd_dir, capsys):
    def explain_query(name: str) -> str:
        get_query_registry()[name](spark, odd_dir).explain("formatted")
        plan_text = capsys.readouterr().out
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan_text
        )
        return plan_text

    return explain_query


def count_operators(plan_text: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize("name", ["score_history", "score_message_payloads"])
def test_scoring_uses_single_arrow_udf_and_no_shuffle(plan, name):
    plan_text = plan(name)
    assert (
        count_operators(plan_text, "ArrowEvalPython"),
        count_operators(plan_text, "Exchange"),
    ) == (1, 0)
    assert "description" not in plan_text


@pytest.mark.parametrize(
    "name", ["decode_messages", "severe_risk_bands", "unstored_accidents"]
)
def test_json_is_parsed_once(plan, name):
    assert len(re.findall(r"JsonToStructsEvaluator|from_json", plan(name))) == 1


def test_last_write_wins_uses_partial_aggregation_and_column_pruning(plan):
    plan_text = plan("serve_id_band_counts")
    assert "partial_max_by" in plan_text
    assert (
        "ReadSchema: struct<write_seq:bigint,accident_id:string,predicted_risk:string>"
        in plan_text
    )


@pytest.mark.parametrize("name", ["serve_latest_summary", "first_rows_by_key"])
def test_top_n_avoids_global_sort(plan, name):
    plan_text = plan(name)
    assert (
        count_operators(plan_text, "TakeOrderedAndProject") == 1
        and "rangepartitioning" not in plan_text
    )


@pytest.mark.parametrize("name", ["top_hotspot_cells", "map_point_sample"])
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


@pytest.mark.parametrize("name", ["top_hotspot_cells", "model_error_by_cell"])
def test_range_filters_are_pushed_down(plan, name):
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(start_lat,-90", plan(name))


def test_latest_summary_pushes_down_log_tail_filter(plan):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(write_seq,", plan("serve_latest_summary")
    )


def test_redelivery_audit_windows_split_hot_keys_by_block(plan):
    windows = re.findall(r"windowspecdefinition\((.*?) ASC", plan("redelivery_audit"))
    assert windows and all("block" in window for window in windows)


def test_band_history_uses_blocks_only_for_hot_keys(plan):
    plan_text = plan("band_change_history")
    cold_branch = plan_text[: plan_text.index("\n      +- ")]
    assert cold_branch.count("Exchange") == 1 and "Join" not in cold_branch
    assert re.search(r"windowspecdefinition\(accident_id#\d+, block", plan_text)


def test_pagination_selects_ids_before_reading_full_rows(plan):
    plan_text = plan("key_hash_page")
    assert (
        "ReadSchema: struct<accident_id:string>" in plan_text
        and "BroadcastHashJoin LeftSemi" in plan_text
    )
    assert (
        count_operators(plan_text, "Scan") == 2 and "rangepartitioning" not in plan_text
    )


def test_dashboard_reads_full_rows_only_from_log_tail(plan):
    plan_text = plan("dashboard_refresh")
    assert (
        count_operators(plan_text, "Scan") == 2
        and "ReadSchema: struct<accident_id:string,predicted_risk:string>" in plan_text
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(write_seq,", plan_text)


@pytest.mark.parametrize("name", ["csv_file_manifest", "csv_inferred_types"])
def test_input_files_are_scanned_once(plan, name):
    assert count_operators(plan(name), "Scan") == 1
