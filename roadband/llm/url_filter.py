"""Classify URLs using site rules and a weighted vocabulary matched by a single Aho-Corasick automaton."""

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from roadband.llm.frames import add_arrow_columns, column

ALLOW, BLOCK = "allow", "block"

# Terms that are enough on their own to flag an adult, gambling, pharmacy or piracy site.
STRICT_TERMS = frozenset(
    "porn porno pornography xxx x-rated adult-x hentai camgirl camgirls sexcam"
    " casino casinos viagra cialis warez keygen".split()
)

# Terms used by such sites and link farms but also by legitimate sites, weighted by signal strength.
SOFT_TERMS = {
    **dict.fromkeys("adult sex nude nudes erotic escort escorts spam".split(), 1.5),
    **dict.fromkeys(
        "bet bets betting gambling poker slots jackpot pills payday torrent phishing".split(),
        1.5,
    ),
    **dict.fromkeys(
        "ads adserver track tracker popup clicks cheap pharmacy replica loans crack dating".split(),
        1.0,
    ),
    **dict.fromkeys(
        "free win bonus hot girls cam cams farm buy discount download".split(), 0.5
    ),
}

MAX_TERMS = 500_000

HOST_AND_PATH_PATTERN = re.compile(r"://([^/?#]*)([^?#]*)")
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

VERDICT_SCHEMA = (
    "host string, path string, rule string, verdict string,"
    " strict_hits int, soft_hits int, soft_weight double, terms array<string>"
)


@dataclass(frozen=True)
class Vocabulary:
    """Blocklist terms and thresholds.

    A URL is blocked by any strict term, or by at least ``min_soft_hits`` distinct soft terms with a total weight of at
    least ``min_soft_weight``.
    """

    strict: Iterable[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_hits: int = 2
    min_soft_weight: float = 2.0

    @classmethod
    def from_table(cls, terms_df: DataFrame, **thresholds) -> "Vocabulary":
        """Build a vocabulary from ``term`` and ``weight`` columns. Terms with a null weight are strict.

        Null and empty terms are dropped, and a duplicate term keeps its highest weight. The whole vocabulary is shipped
        to every task, so a table with more than ``MAX_TERMS`` rows raises an error.
        """
        rows = (
            terms_df.where("term != ''")
            .selectExpr("lower(term)", "double(weight)")
            .limit(MAX_TERMS + 1)
            .collect()
        )
        if len(rows) > MAX_TERMS:
            raise ValueError(f"a vocabulary has at most {MAX_TERMS} terms")
        soft = dict(
            sorted((term, weight) for term, weight in rows if weight is not None)
        )
        return cls(
            frozenset(term for term, weight in rows if weight is None),
            soft,
            **thresholds,
        )


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str] | None = None,
    vocabulary: Vocabulary = Vocabulary(),
    url_column: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, ``rule`` and ``verdict``, plus the matched ``terms`` and hit counts.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path
    continues up to ``?`` or ``#``. ``rules`` maps a combined host and path prefix (``example.org/news/``) to ``allow``
    or ``block``. Rules also apply to subdomains. The longest matching rule wins, with ties going to the longer host.
    If no rule matches, the vocabulary determines the verdict. It is matched against the full percent-decoded,
    lowercased URL, and a term only counts if it is not adjacent to a letter: ``sex`` does not match ``sussex``.

    A null URL, or one without ``://``, has an empty host and path; null and empty URLs are allowed. Each row is
    classified independently, in time linear in its length, so duplicate rows get the same verdict and empty input gives
    empty output. Existing columns with the same names as the added ones are replaced.
    """
    rule_matcher = _SiteRuleMatcher(rules or {})
    term_matcher = _TermMatcher(vocabulary)

    def classify_url(url: str) -> tuple:
        match = HOST_AND_PATH_PATTERN.search(url)
        host, path = (match[1].translate(ASCII_LOWER), match[2]) if match else ("", "")
        rule, action = rule_matcher.longest(host, path)
        strict, soft = term_matcher.find(unquote(url).lower())
        soft_weight = sum(weight for _, weight in sorted(soft.items()))
        blocked = strict or (
            len(soft) >= vocabulary.min_soft_hits
            and soft_weight >= vocabulary.min_soft_weight
        )
        verdict = action or (BLOCK if blocked else ALLOW)
        return (
            host,
            path,
            rule,
            verdict,
            len(strict),
            len(soft),
            soft_weight,
            sorted([*strict, *soft]),
        )

    def classify(urls: pa.Array) -> list[tuple]:
        return list(zip(*map(classify_url, urls.to_pylist())))

    return add_arrow_columns(
        pages,
        coalesce(column(url_column).cast("string"), lit("")),
        classify,
        VERDICT_SCHEMA,
    )


class _SiteRuleMatcher:
    def __init__(self, rules: Mapping[str, str]) -> None:
        self.by_host = defaultdict(list)
        for rule, action in rules.items():
            if action not in (ALLOW, BLOCK):
                raise ValueError(
                    f"rule {rule!r} must say {ALLOW} or {BLOCK}, not {action!r}"
                )
            host, slash, path = rule.partition("/")
            self.by_host[host.translate(ASCII_LOWER)].append(
                (slash + path, rule, action)
            )
        self.most_labels = max(
            (host.count(".") + 1 for host in self.by_host), default=0
        )

    def longest(self, host: str, path: str) -> tuple[str | None, str | None]:
        labels = host.rsplit(".", self.most_labels)
        domains = (".".join(labels[start:]) for start in range(len(labels)))
        matches = [
            (rule, action)
            for domain in domains
            for prefix, rule, action in self.by_host.get(domain, ())
            if path.startswith(prefix)
        ]
        return max(matches, key=lambda match: len(match[0]), default=(None, None))


class _TermMatcher:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self.automaton = ahocorasick.Automaton()
        for term, weight in (
            dict(vocabulary.soft) | dict.fromkeys(vocabulary.strict)
        ).items():
            self.automaton.add_word(term.lower(), (term.lower(), weight))
        self.automaton.make_automaton()

    def find(self, url: str) -> tuple[set[str], dict[str, float]]:
        """Return the whole-word matches in a URL: the strict terms, and the soft terms with their weights."""
        strict, soft, padded = set(), {}, f" {url} "
        for end_index, (term, weight) in (
            self.automaton.iter(padded) if len(self.automaton) else ()
        ):
            if (
                padded[end_index - len(term)].isalpha()
                or padded[end_index + 1 : end_index + 2].isalpha()
            ):
                continue
            if weight is None:
                strict.add(term)
            else:
                soft[term] = weight
        return strict, soft
