"""Prediction history reports derived from the write log."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    lit,
    max_by,
    percentile_approx,
    posexplode,
    row_number,
    when,
    xxhash64,
)

from roadband.functions.bands import ERROR, RiskPolicy
from roadband.functions.numbers import is_finite
from roadband.functions.times import utc_date
from roadband.operators.latest import ALL
from roadband.operators.ordered import prefix_scan, with_range_blocks
from roadband.operators.skew import HOT_KEY_FRACTION, is_frequent, lookup_join
from roadband.workspace import materialize

# 2^14 registers give a standard error of 0.8% and use at most 16 KB per sketch.
HLL_LG_CONFIG_K = 14

QUANTILE_PERCENTS = (10, 50, 75, 90, 99)
QUANTILE_ACCURACY = 1000


def as_of(writes: DataFrame, cutoff_time: datetime) -> DataFrame:
    """Return each accident's latest prediction with an event time before ``cutoff_time``, alongside its current band."""
    key_columns = ["accident_id"]
    write_seq = col("write_seq")
    is_visible = coalesce(col("event_time") < lit(cutoff_time), lit(False))
    value_columns = ["write_seq", "predicted_risk", "risk_value", "actual_severity"]
    latest_per_accident = writes.groupBy(key_columns).agg(
        *(
            max_by(column, when(is_visible, write_seq)).alias(column)
            for column in value_columns
        ),
        max_by("predicted_risk", write_seq).alias("current_risk"),
    )
    snapshot = materialize(latest_per_accident.where(write_seq.isNotNull()), "as-of")

    # Any write after the last visible one is itself not visible, so only non-visible writes need to be joined.
    non_visible_writes = writes.where(~is_visible).select(
        *key_columns, write_seq.alias("unseen_seq")
    )
    later_write_counts = (
        lookup_join(
            non_visible_writes,
            snapshot.rows.select(*key_columns, write_seq),
            key_columns,
            lookup_size=snapshot.size,
        )
        .where(col("unseen_seq") > write_seq)
        .groupBy(key_columns)
        .agg(count_distinct("unseen_seq").alias("later_writes"))
    )
    return snapshot.rows.join(later_write_counts, key_columns, "left").fillna(
        0, "later_writes"
    )


def compute_band_intervals(writes: DataFrame) -> DataFrame:
    """Return one row per run of an accident's consecutive writes in the same band, with its sequence range.

    Most accidents need only one shuffle and standard window functions. Hot keys are split into range blocks to avoid skew.
    """
    is_hot_key = is_frequent(writes, ["accident_id"], HOT_KEY_FRACTION)
    return _band_intervals_for_cold_keys(writes.where(~is_hot_key)).unionByName(
        _band_intervals_for_hot_keys(writes.where(is_hot_key))
    )


def _band_intervals_for_cold_keys(writes: DataFrame) -> DataFrame:
    seq_window = Window.partitionBy("accident_id").orderBy("write_seq")
    band = col("predicted_risk")
    deduplicated = (
        writes.select("accident_id", "write_seq", band)
        .repartition("accident_id")
        .distinct()
    )
    numbered = deduplicated.withColumns(
        {
            "previous_risk": lag(band).over(seq_window),
            "place": row_number().over(seq_window),
            "end": count("*").over(Window.partitionBy("accident_id")) + 1,
        }
    )
    return numbered.where(~band.eqNullSafe(col("previous_risk"))).select(
        "accident_id",
        row_number().over(seq_window).cast("bigint").alias("spell_no"),
        band,
        "previous_risk",
        col("write_seq").alias("from_seq"),
        lead("write_seq").over(seq_window).alias("until_seq"),
        (coalesce(lead("place").over(seq_window), "end") - col("place")).alias(
            "writes"
        ),
    )


def _band_intervals_for_hot_keys(writes: DataFrame) -> DataFrame:
    key_columns = ["accident_id"]
    band = col("predicted_risk")
    deduplicated = with_range_blocks(
        writes.select(*key_columns, "write_seq", band).distinct(),
        "write_seq",
        like=writes,
    )
    with_previous = prefix_scan(
        deduplicated, key_columns, "write_seq", previous={"previous_risk": band}
    )
    starts_interval = ~band.eqNullSafe(col("previous_risk"))
    numbered = prefix_scan(
        with_previous,
        key_columns,
        "write_seq",
        totals={"spell_no": starts_interval.cast("int")},
    )

    # A write that starts an interval also closes the previous one, so emit a row for each.
    closes_previous = starts_interval & (col("spell_no") > 1)
    exploded = numbered.withColumn(
        "ending", explode(when(closes_previous, lit([0, 1])).otherwise(lit([0])))
    )
    is_in_interval = col("ending") == 0
    return exploded.groupBy(
        "accident_id", (col("spell_no") - col("ending")).alias("spell_no")
    ).agg(
        F.max(when(is_in_interval, band)).alias("predicted_risk"),
        F.max(when(is_in_interval & starts_interval, col("previous_risk"))).alias(
            "previous_risk"
        ),
        F.min("write_seq").alias("from_seq"),
        F.max(when(~is_in_interval, col("write_seq"))).alias("until_seq"),
        count_if(is_in_interval).alias("writes"),
    )


def find_band_mismatches(
    writes: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Count writes whose band does not match their risk value under ``policy``, grouped by stored and expected band.

    The expected band is ``ERROR`` for null values, values outside [0, 1] and the 0.0 sentinel of an ``ERROR`` write.
    """
    risk_value = col("risk_value")
    stored_band = col("predicted_risk")
    is_error_sentinel = (stored_band == ERROR) & (risk_value == 0)
    expected_band = policy.band_of(
        when(risk_value.between(0, 1) & ~is_error_sentinel, risk_value)
    )
    return (
        writes.withColumn("expected_risk", expected_band)
        .where(stored_band != col("expected_risk"))
        .groupBy("predicted_risk", "expected_risk")
        .agg(
            count_distinct("write_seq").alias("writes"),
            F.min("write_seq").alias("first_seq"),
            F.max("write_seq").alias("last_seq"),
        )
    )


def estimate_distinct_accidents(writes: DataFrame) -> DataFrame:
    """Estimate distinct accident counts per event date and band, with subtotals and a grand total.

    A single pass over the log builds one HyperLogLog sketch per date and band; the totals merge those sketches.
    """
    event_day = coalesce(
        utc_date(col("event_time")).cast("string"), lit("unknown")
    ).alias("event_day")
    estimates = (
        writes.groupBy(event_day, "predicted_risk")
        .agg(hll_sketch_agg(xxhash64("accident_id"), HLL_LG_CONFIG_K).alias("sketch"))
        .cube("event_day", "predicted_risk")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("accidents"))
    )
    return estimates.fillna(ALL, ["event_day", "predicted_risk"])


def risk_quantiles(writes: DataFrame) -> DataFrame:
    """Compute approximate daily quantiles of the risk values. Each is an observed value, with a rank error of about 0.1%."""
    scored_writes = writes.where(
        (col("predicted_risk") != ERROR) & is_finite(col("risk_value"))
    )
    daily_values = scored_writes.where("event_time IS NOT NULL").select(
        "write_seq", utc_date(col("event_time")).alias("event_day"), "risk_value"
    )
    quantiles = percentile_approx(
        "risk_value",
        [percent / 100 for percent in QUANTILE_PERCENTS],
        QUANTILE_ACCURACY,
    )
    daily_stats = (
        daily_values.distinct()
        .groupBy("event_day")
        .agg(count("*").alias("writes"), quantiles.alias("quantiles"))
    )
    return daily_stats.select(
        "event_day", "writes", posexplode("quantiles").alias("index", "risk_value")
    ).select(
        "event_day",
        lit(list(QUANTILE_PERCENTS))[col("index")].alias("quantile_percent"),
        "writes",
        "risk_value",
    )
