"""The cohort's stays as hourly series: every clock hour with its vital signs and treatments."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careline.functions.times import hour_of
from careline.operators.hourly import STAY_KEYS, complete_measurements

# Vital signs of the panel and the exact item labels that measure them.
VITAL_SIGNS: dict[str, list[str]] = {
    "heart_rate": ["Heart Rate"],
    "respiratory_rate": ["Respiratory Rate"],
    "oxygen_saturation": ["O2 saturation pulseoxymetry"],
    "systolic_pressure": ["Non Invasive Blood Pressure systolic"],
    "temperature": ["Temperature Celsius", "Temperature Fahrenheit"],
}

_HOUR = "INTERVAL '1' HOUR"


def stay_hours(stays: DataFrame) -> DataFrame:
    """Every clock hour of each stay, from the one with ``intime`` to the one with ``outtime``.

    ``hour`` counts from 0.  A stay without an end, or with an end in an hour before its
    start, has no hours.
    """
    first, last = hour_of(F.col("intime")), hour_of(F.col("outtime"))
    hours = F.when(first <= last, F.sequence(first, last, F.expr(_HOUR)))
    return stays.select(*STAY_KEYS, F.posexplode(hours).alias("hour", "hour_start")) \
        .withColumn("hour", F.col("hour").cast("bigint"))


def vital_sign_values(events: DataFrame, d_items: DataFrame) -> DataFrame:
    """Complete events that measure a vital sign, with its name as ``sign``."""
    names = F.create_map(*[F.lit(x) for sign, labels in VITAL_SIGNS.items() for label in labels for x in (label, sign)])
    signs = d_items.select("itemid", names[F.col("label")].alias("sign")).where("sign IS NOT NULL")
    return complete_measurements(events).join(signs, "itemid")


def hourly_vital_signs(events: DataFrame, d_items: DataFrame) -> DataFrame:
    """Mean of each vital sign per stay and clock hour, whatever item or unit it was charted under."""
    return vital_sign_values(events, d_items) \
        .groupBy("icustay_id", hour_of(F.col("charttime")).alias("hour_start")) \
        .agg(*[F.avg(F.when(F.col("sign") == sign, F.col("value"))).alias(sign) for sign in VITAL_SIGNS])


def treated_hours(episodes: DataFrame, name: str) -> DataFrame:
    """The clock hours of each stay that episodes touch, marked by a column ``name``.

    An episode touches the hour it starts in, the one it ends in, even on the full hour, and
    all between.  Episodes that end before they start touch none.
    """
    touched = F.sequence(hour_of(F.col("starttime")), hour_of(F.col("endtime")), F.expr(_HOUR))
    return episodes.where("starttime <= endtime").select("icustay_id", F.explode(touched).alias("hour_start")) \
        .distinct().withColumn(name, F.lit(True))


def hourly_panel(stays: DataFrame, events: DataFrame, d_items: DataFrame, vasopressor: DataFrame,
                 ventilation: DataFrame) -> DataFrame:
    """One row per stay and clock hour: means of the vital signs, null without values, and treatment status."""
    parts = [hourly_vital_signs(events, d_items), treated_hours(vasopressor, "vasopressor"),
             treated_hours(ventilation, "ventilated")]
    joined = reduce(lambda panel, part: panel.join(part, ["icustay_id", "hour_start"], "left"), parts, stay_hours(stays))
    return joined.select(*STAY_KEYS, "hour", "hour_start", *VITAL_SIGNS,
                         *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("vasopressor", "ventilated")])
