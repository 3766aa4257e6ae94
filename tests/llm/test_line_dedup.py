import random
from itertools import product

import pytest
from pyspark.sql.functions import col, levenshtein

from roadband.llm.line_dedup import deduplicate_lines, is_within_one_edit
from roadband.workspace import create_small_dataframe
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import assert_extra_columns_unchanged, prose, table

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_removed", "emptied"]


def within_one_edit(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(longer) - len(shorter) > 1:
        return False
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(shorter, longer)) if x != y), len(shorter)
    )
    return (
        shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def brute_force_line_dedup(texts: list[str], min_chars: int, is_match) -> list[tuple]:
    def is_duplicate(line: str, earlier: str) -> bool:
        meets_min_chars = (
            min(len(line.strip(" ")), len(earlier.strip(" "))) >= min_chars
        )
        return is_match(line, earlier) if meets_min_chars else line == earlier

    seen, result = [], []
    for doc_id, text in enumerate(texts):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            if not line.strip() or not any(
                is_duplicate(line, earlier) for earlier in seen
            ):
                retained_lines.append(line)
            seen += [line] * bool(line.strip())
        emptied = len(retained_lines) < len(lines) and not any(
            line.strip() for line in retained_lines
        )
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
                emptied,
            )
        )
    return result


@pytest.mark.parametrize(
    ("max_edits", "alike"), [(1, within_one_edit), (0, str.__eq__)]
)
def test_line_dedup_matches_brute_force(spark, max_edits, alike):
    rng = random.Random(1)
    lines = [
        "".join(rng.choices("abé😀 ", k=rng.choice([0, 2, 3, 4, 7, 30, 200])))
        for _ in range(150)
    ]
    for _ in range(600):
        line = rng.choice(lines)
        edit_pos = rng.choice(
            [
                0,
                len(line) // 2,
                max(len(line) - 1, 0),
                len(line),
                rng.randint(0, len(line)),
            ]
        )
        lines.append(
            line[:edit_pos]
            + rng.choice(["", "x", "😀", "xy"])
            + line[edit_pos + rng.randint(0, 1) :]
        )
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]

    result = deduplicate_lines(
        table(spark, list(enumerate(texts))), max_edits, min_chars=3
    )
    assert_rows_equal(
        result.select(RESULT_COLUMNS), brute_force_line_dedup(texts, 3, alike)
    )


@pytest.mark.parametrize("max_edits", [0, 1])
def test_short_lines_require_exact_match_and_blank_lines_are_preserved(
    spark, max_edits
):
    blanks = "\n  \n\t\n\r\n\u00a0"
    docs = [
        (1, f"Yes.\n}}\nYes.\n{blanks}"),
        (2, f"Yet.\nYes.\n{blanks}"),
        (3, "}\n\nYet."),
    ]
    expected = [
        (1, f"Yes.\n}}\n{blanks}", 8, 1, False),
        (2, f"Yet.\n{blanks}", 7, 1, False),
        (3, "", 3, 2, True),
    ]
    assert_rows_equal(
        deduplicate_lines(table(spark, docs), max_edits).select(RESULT_COLUMNS),
        expected,
    )


def test_is_within_one_edit_matches_levenshtein(spark):
    strings = [
        "".join(letters)
        for length in range(5)
        for letters in product("aé😀", repeat=length)
    ]
    pairs_df = create_small_dataframe(
        spark, product(strings, strings), "one string, other string"
    )
    result = pairs_df.select(
        is_within_one_edit(col("one"), col("other")), levenshtein("one", "other") <= 1
    )
    assert_rows_equal(result.distinct(), [(True, True), (False, False)])


def test_handles_edge_case_rows(spark):
    long_line = prose(random.Random(2), 30_000).replace("\n", " ")
    one_edit_line, two_edit_line = (
        long_line[:99_000] + "#" + long_line[99_000:],
        "##" + long_line,
    )
    docs = [
        (1, None),
        (2, ""),
        (3, "a footer line\n\n}\na footer line"),
        (3, "a footer line\n\n}\na footer line"),
        (None, "a footer line\nits very own line"),
        (4, "}\na footer line\r"),
        (5, long_line),
        (6, f"{one_edit_line}\n{two_edit_line}"),
    ]
    result = deduplicate_lines(
        table(spark, docs).withColumnRenamed("lang", "Emptied")
    ).cache()
    expected = [
        (1, None, 0, 0, False),
        (2, "", 1, 0, False),
        *[(3, "a footer line\n\n}", 4, 1, False)] * 2,
        (None, "its very own line", 2, 1, False),
        (4, "", 2, 2, True),
        (5, long_line, 1, 0, False),
        (6, two_edit_line, 2, 1, False),
    ]
    assert_rows_equal(result.select(RESULT_COLUMNS), expected)
    assert_extra_columns_unchanged(result)


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    result = deduplicate_lines(table(spark, []))
    assert rows(result) == []
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(ValueError):
        deduplicate_lines(result, max_edits=2)
