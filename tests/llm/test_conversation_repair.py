"""Tests for conversation repair. All chat turns are synthetic, and most are deliberately malformed."""

import random
import time
from itertools import product

import pytest

from roadband.llm import audit_trail, conversation_edits
from roadband.llm.audit_trail import Trail
from roadband.llm.conversation_repair import repair_conversations
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import table
from tests.llm.exhaustive_repair import sort_rows, repair, report

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string, segment string"


@pytest.fixture(scope="module")
def conversations() -> dict[int | None, list[tuple]]:
    rng = random.Random(21)
    roles = ["user", "assistant"] * 3 + ["system", "agent", "tool", "User", "", None]
    texts = [
        None,
        "",
        " \t\x0b",
        " ",
        "Yes.",
        "Yes.",
        "So? \n",
        "and then",
        "é! 😀",
        *(f"Line {n}." for n in range(9)),
    ]

    def generate_turn() -> tuple:
        return rng.choice([None, *range(-1, 12)]), rng.choice(roles), rng.choice(texts)

    generated = {
        conv_id: [generate_turn() for _ in range(rng.randint(1, 8))]
        for conv_id in [None, *range(120)]
    }
    return generated | {
        200: [(5, "user", "Again.")] * 9,
        201: [(0, "user", "long " * 400_000), (1, "assistant", "No.")],
    }


@pytest.mark.parametrize("segment_rows", [1000, 2])
def test_repairs_match_exhaustive_search_regardless_of_segment_size(
    spark, conversations, segment_rows
):
    turns_df = table(
        spark,
        [(conv_id, *row) for conv_id, turns in conversations.items() for row in turns],
        SCHEMA,
    )
    repairs = repair_conversations(turns_df, segment_rows)
    assert_rows_equal(
        repairs.report(),
        [(conv_id, *report(turns)) for conv_id, turns in conversations.items()],
    )

    repaired = {
        conv_id: repair(sort_rows(turns))[2] for conv_id, turns in conversations.items()
    }
    expected = [
        (conv_id, index, *turn)
        for conv_id, turns in repaired.items()
        for index, turn in enumerate(turns)
    ]
    assert_rows_equal(
        repairs.turns().select("conv_id", "turn", "role", "text"), expected
    )


def test_empty_input_returns_no_repairs(spark):
    repairs = repair_conversations(table(spark, [], SCHEMA))
    assert rows(repairs.report()) == rows(repairs.turns()) == []


def test_plan_selects_first_minimum_cost_audit_for_all_short_conversations():
    templates = {"-": "Row {}.", "t": "Row {}", "b": ""}
    for length in range(4):
        for codes in product(product("suao", templates), repeat=length):
            turns = [
                (index, role, templates[fault].format(index))
                for index, (role, fault) in enumerate(codes)
            ]
            assert (
                conversation_edits.plan("".join(map("".join, codes)))[:2]
                == repair(turns)[:2]
            )


def test_concatenated_segment_audits_match_unsegmented_audit():
    rng = random.Random(22)
    for _ in range(30):
        codes = "".join(rng.choice("suuaao") + rng.choice("---tbd") for _ in range(90))
        segments = [codes[start : start + 14] for start in range(0, len(codes), 14)]
        exit_states = conversation_edits.find_exit_states(
            list(map(conversation_edits.crossings, segments))
        )
        plans = list(
            map(
                conversation_edits.plan,
                segments,
                [conversation_edits.START, *exit_states],
                exit_states,
            )
        )
        assert (
            "".join(plan.audit for plan in plans)
            == conversation_edits.plan(codes).audit
        )


@pytest.mark.parametrize("modulus", [audit_trail.HASH_MODULUS, 3])
def test_trails_compare_lexicographically_despite_hash_collisions(monkeypatch, modulus):
    monkeypatch.setattr(audit_trail, "HASH_MODULUS", modulus)
    rng, trails = random.Random(23), [Trail()]
    for _ in range(200):
        trails.append(Trail(rng.choice(trails[-6:]), rng.randrange(3)))
    trail_symbols = [(trail, trail.symbols()) for trail in trails]
    assert all(
        (a < b) == (symbols_a < symbols_b)
        for (a, symbols_a), (b, symbols_b) in product(trail_symbols, repeat=2)
    )


def test_ties_at_every_row_do_not_take_quadratic_time():
    start_time = time.process_time()
    assert conversation_edits.plan("u-" * 20_001).cost == 20_002
    assert time.process_time() - start_time < 20
