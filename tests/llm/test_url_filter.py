"""Tests for URL filtering. All URLs are fictional."""

import random
import re

import pytest

from roadband.llm.queries import SITE_RULES
from roadband.llm.url_filter import Vocabulary, filter_urls
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import assert_extra_columns_unchanged, table

SCHEMA = "page_id bigint, url string"


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "https://WWW.Example.org/es/1?a#b",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/19",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        (
            "https://casino.example.org/ES/",
            "casino.example.org",
            "/ES/",
            "org/",
            "allow",
        ),
        ("https://casino.example.org?/es/", "casino.example.org", "", None, "block"),
        ("x://É.com/de/://org/", "É.com", "/de/://org/", "com/de/", "block"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        (
            f"http://{'a.' * 50_000}com/fr/",
            f"{'a.' * 50_000}com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = table(
        spark, [(None, row[0], "old") for row in expected], f"{SCHEMA}, Verdict string"
    )
    result = filter_urls(pages, SITE_RULES)
    assert_rows_equal(result.select("url", "host", "path", "rule", "verdict"), expected)
    assert_extra_columns_unchanged(result)


def test_blocks_on_one_strict_term_or_multiple_soft_terms(spark):
    expected = [
        ("http://best-casino24.example.net/", "block", ["casino"]),
        ("http://example.net/%50ORN", "block", ["porn"]),
        ("http://cheap-pills.example.net/", "block", ["cheap", "pills"]),
        ("http://adult.example.net/adult/education?x=1", "allow", ["adult"]),
        ("http://free.example.net/download", "allow", ["download", "free"]),
        ("http://sussex.example.net/specialist/alphabets", "allow", []),
    ]
    result = filter_urls(table(spark, [(1, row[0]) for row in expected], SCHEMA))
    assert_rows_equal(result.select("url", "verdict", "terms"), expected)


def test_vocabulary_from_table_matches_brute_force(spark):
    rng = random.Random(32)
    terms = [
        ("abc", None),
        ("AB", 1.5),
        ("ab", 0.5),
        ("b-c", 1.0),
        ("c", 0.5),
        ("bé", 0.5),
        (None, 1.0),
        ("", None),
    ]
    vocabulary = Vocabulary.from_table(
        table(spark, terms, "term string, weight double")
    )
    weights = {"abc": 0.0, "ab": 1.5, "b-c": 1.0, "c": 0.5, "bé": 0.5}

    def brute_force_verdict(url: str) -> tuple:
        matches = sorted(
            term
            for term in weights
            if re.search(rf"(?<![a-zé]){term}(?![a-zé])", url.lower())
        )
        is_blocked = "abc" in matches or (
            len(matches) >= 2 and sum(map(weights.get, matches)) >= 2
        )
        return url, "block" if is_blocked else "allow", matches

    urls = [
        "".join(rng.choices([*"aBcé-/.7", "ab", "b-c"], k=rng.randrange(30)))
        for _ in range(1500)
    ]
    result = filter_urls(
        table(spark, [(1, url) for url in urls], SCHEMA), vocabulary=vocabulary
    )
    assert_rows_equal(
        result.select("url", "verdict", "terms"), list(map(brute_force_verdict, urls))
    )


def test_allows_benign_urls_resembling_blocked_terms(spark):
    paths = """middlesex/council essex-farm-shop alphabet/free-download track-and-field/win adult-education/courses
        pharmacy/opening-hours student-loans/repaying radiocarbon-dating hot-springs/girls-school escort-carrier/history
        socialism/specialists memory-slots/upgrade spam-filter/settings poker-dice/rules sex-ratio/statistics
        crack-in-the-wall/repair cheap-flights/tips replica-set/manual super-bowl-xxxv phishing/how-to-report""".split()
    result = filter_urls(
        table(spark, [(1, f"https://example.net/{path}") for path in paths], SCHEMA)
    )
    assert rows(result.where("verdict = 'block'").select("url")) == []


def test_longer_host_breaks_tie_between_equal_length_rules(spark):
    result = filter_urls(
        table(spark, [(1, "http://a.net/bc")], SCHEMA),
        {"net/bc": "allow", "a.net/": "block"},
    )
    assert rows(result.select("rule", "verdict")) == [("a.net/", "block")]


def test_empty_input_empty_vocabulary_and_invalid_rules(spark):
    assert rows(filter_urls(table(spark, [], SCHEMA))) == []
    pages = table(spark, [(1, "http://casino.example.net/")], SCHEMA)
    assert (
        filter_urls(pages, vocabulary=Vocabulary(strict=(), soft={})).first().verdict
        == "allow"
    )
    with pytest.raises(ValueError):
        filter_urls(pages, {"net/": "maybe"})
