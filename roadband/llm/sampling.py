"""Deterministic, size-limited sampling of labelled rows for training the classifiers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    lit,
    regexp_extract_all,
    row_number,
    xxhash64,
)


def sample_per_label(df: DataFrame, sample_rows: int) -> DataFrame:
    """Return a stratified sample of at most ``sample_rows`` rows, with an equal quota for each ``label``.

    The rows with the lowest ``draw`` hash are selected. Each label is prefiltered to about twice its quota before
    ranking, so no task has to process all of a label's rows.
    """
    label_counts = df.groupBy("label").count().limit(sample_rows + 1).collect()
    if len(label_counts) > sample_rows:
        raise ValueError(f"a sample of {sample_rows} rows cannot hold every label")
    if not label_counts:
        return df
    quota = sample_rows // len(label_counts)
    fractions = create_map(
        *(
            lit(value)
            for label, count in label_counts
            for value in (label, (2 * quota + 20) / count)
        )
    )
    candidates = df.where(col("draw") / 2.0**64 + 0.5 <= fractions[col("label")])
    rank = row_number().over(
        Window.partitionBy("label").orderBy(*df.drop("label").columns)
    )
    return candidates.withColumn("rank", rank).where(col("rank") <= quota).drop("rank")


def split_into_passages(sample: DataFrame, max_chars: int) -> DataFrame:
    """Split each ``text`` into ``passage`` rows of up to ``max_chars`` characters, with ``label`` and a ``draw`` hash."""
    passage = explode(
        regexp_extract_all("text", lit(f"(?s).{{1,{max_chars}}}"), 0)
    ).alias("passage")
    return sample.select("label", passage).select(
        "label", xxhash64("passage").alias("draw"), "passage"
    )
