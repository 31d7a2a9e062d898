"""Clock-bucket aggregates of measurements and of treatment starts.

Aggregations run partial-then-final: each task pre-aggregates its rows before the
shuffle, so a hot item or a long stay contributes one partial row per task and
bucket rather than all its events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careline.functions.times import bucket

MEASUREMENT_KEYS = ["subject_id", "hadm_id", "icustay_id", "itemid", "valueuom"]
STAY_KEYS = ["subject_id", "hadm_id", "icustay_id"]


def complete_measurements(events: DataFrame) -> DataFrame:
    """Events with every key, a time, a unit and a real number (null and NaN values dropped).

    A valid value with a null unit is dropped too, since the unit is a group key.
    """
    cond = F.col("value").isNotNull() & ~F.isnan("value") & F.col("charttime").isNotNull()
    for c in MEASUREMENT_KEYS:
        cond = cond & F.col(c).isNotNull()
    return events.where(cond)


def bucket_values(events: DataFrame, width: str = "1 hour") -> DataFrame:
    """Complete rows as sums of one value each: ``value_sum``, ``value_count`` and their clock bucket.

    Sums and counts add up in any order, so this is the unit of incremental upkeep.
    """
    return complete_measurements(events).select(
        *MEASUREMENT_KEYS, bucket(F.col("charttime"), width).alias("w"), "value"
    ).select(
        *MEASUREMENT_KEYS,
        F.col("w.start").alias("charttime_start"),
        F.col("w.end").alias("charttime_end"),
        F.col("value").alias("value_sum"),
        F.lit(1).cast("bigint").alias("value_count"),
    )


def bucket_partials(events: DataFrame, width: str = "1 hour") -> DataFrame:
    """Per stay, item, unit and clock bucket: ``value_sum`` and ``value_count`` of complete rows."""
    agg = complete_measurements(events).groupBy(
        *MEASUREMENT_KEYS, bucket(F.col("charttime"), width).alias("w")
    ).agg(
        F.sum("value").alias("value_sum"),
        F.count(F.lit(1)).alias("value_count"),
    )
    return agg.select(
        *MEASUREMENT_KEYS,
        F.col("w.start").alias("charttime_start"),
        F.col("w.end").alias("charttime_end"),
        "value_sum", "value_count",
    )


def finish_buckets(partials: DataFrame) -> DataFrame:
    """Bucket sums and counts with the mean added, in the published column order."""
    return partials.select(
        *MEASUREMENT_KEYS, "charttime_start", "charttime_end", "value_sum",
        (F.col("value_sum") / F.col("value_count")).alias("value_avg"),
        F.col("value_count").cast("long").alias("value_count"),
    )


def bucket_measurements(events: DataFrame, width: str = "1 hour") -> DataFrame:
    """Sum, mean and count of values per stay, item, unit and clock bucket of ``width``.

    Buckets are half-open ``[charttime_start, charttime_end)`` and aligned to the
    clock; empty buckets give no row and repeated rows count each time.
    """
    return finish_buckets(bucket_partials(events, width))


def hourly_measurements(events: DataFrame) -> DataFrame:
    """Hourly sum, mean and count of values per stay, item and unit."""
    return bucket_measurements(events, "1 hour")


def daily_measurements(events: DataFrame) -> DataFrame:
    """Calendar-day sum, mean and count of values per stay, item and unit."""
    return bucket_measurements(events, "1 day")


def hourly_starts(episodes: DataFrame, number_col: str = "vasonum",
                  by: list[str] | None = None, width: str = "1 hour") -> DataFrame:
    """Number of episodes starting in each clock hour of each stay.

    Episodes with any null column are dropped first; an episode counts once in
    the hour of its ``starttime``, however long it lasts.  ``by`` adds leading
    group columns (for example ``drug``).
    """
    lead = by or []
    cols = [*lead, *STAY_KEYS, number_col, "starttime", "endtime"]
    ep = episodes.select(*cols).na.drop(how="any")
    agg = ep.groupBy(*lead, *STAY_KEYS, bucket(F.col("starttime"), width).alias("w")).agg(
        F.count(number_col).alias("intervention_count")
    )
    return agg.select(
        *lead, *STAY_KEYS,
        F.col("w.start").alias("windowstart"),
        F.col("w.end").alias("windowend"),
        "intervention_count",
    )
