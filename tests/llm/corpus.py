"""Small synthetic text corpora for tests. Words are built from random syllables; all IDs and addresses are fake."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadband.workspace import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "aa": "ka lo mi ta nu ke so ri ha po".split(),
    "bb": "sch ung ein ber tz ach keit ver ü ie".split(),
    "cc": "да но ви ра же ко ли ст му бы".split(),
}

# Column names that collide with the operators' internal columns or are awkward to reference.
CONFLICTING_COLUMNS = [
    "key",
    "value",
    "found",
    "row",
    "id",
    "content",
    "first",
    "line",
    "count",
    "Key_",
    "a.b",
]


def words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def prose(rng: random.Random, count: int, language: str = "aa") -> str:
    """Generate ``count`` words of text, with ten words per sentence and three sentences per line."""
    sentences = [
        " ".join(words(rng, min(10, count - start), language))
        for start in range(0, count, 10)
    ]
    punctuated = [f"{sentence.capitalize()}." for sentence in sentences]
    return "\n".join(
        " ".join(punctuated[start : start + 3])
        for start in range(0, len(punctuated), 3)
    )


def junk(rng: random.Random, count: int) -> str:
    """Generate symbol-heavy text, using words long enough that n-grams rarely repeat."""
    symbols = rng.choice([["***", "&&&", "$$$"], [" |"]])
    return " ".join("".join(words(rng, 2)) + rng.choice(symbols) for _ in range(count))


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame from null-padded rows, adding extra columns with conflicting names."""
    padded_rows = [(*row, *[None] * (schema.count(",") + 1 - len(row))) for row in rows]
    return (
        create_small_dataframe(spark, padded_rows, schema)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    )


def assert_extra_columns_unchanged(result_df: DataFrame) -> None:
    distinct_rows = (
        result_df.select([f"`{name}`" for name in CONFLICTING_COLUMNS])
        .distinct()
        .collect()
    )
    assert [tuple(row) for row in distinct_rows] == [
        ("extra",) * len(CONFLICTING_COLUMNS)
    ]


def find_connected_components(count: int, has_edge) -> list[int]:
    """Label each of ``count`` nodes with the lowest node ID in its connected component."""
    labels = list(range(count))
    for a in range(count):
        for b in range(a):
            if labels[a] != labels[b] and has_edge(a, b):
                old_label, new_label = max(labels[a], labels[b]), min(
                    labels[a], labels[b]
                )
                labels = [
                    new_label if label == old_label else label for label in labels
                ]
    return labels
