"""Courses of treatment, how vital signs respond to them, and what comes hours later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careline.functions.times import fractional_hours, hour_of
from careline.operators.extract import DRUG_SERIES, stay_episodes
from careline.operators.hourly import STAY_KEYS
from careline.operators.panel import VITAL_SIGNS

# Hours before and after a course begins whose vital signs are compared.
RESPONSE_HOURS = 2
# Hours of the forecasting table that are looked back on, skipped and forecast.
SEEN_HOURS, SKIPPED_HOURS, FORECAST_HOURS = 6, 6, 4


def treatment_episodes(drug_durations: DataFrame, ventilation_durations: DataFrame, icustays: DataFrame) -> DataFrame:
    """Episodes of every drug series and of ventilation inside their stay, with the name of the ``treatment``."""
    drugs = drug_durations.where(F.col("drug").isin(*DRUG_SERIES)).select(
        "icustay_id", F.col("drug").alias("treatment"), F.col("vasonum").alias("number"), "starttime", "endtime")
    air = ventilation_durations.select(
        "icustay_id", F.lit("ventilation").alias("treatment"), F.col("ventnum").alias("number"), "starttime", "endtime")
    return stay_episodes(drugs.unionByName(air), icustays, "number", ["treatment"]).drop("number")


def treatment_courses(episodes: DataFrame) -> DataFrame:
    """Episodes of one stay and treatment that overlap or touch, joined into continuous courses.

    Episodes that end before they start are left out.  Any gap begins a new course.
    """
    of = Window.partitionBy(*STAY_KEYS, "treatment")
    in_order = of.orderBy("starttime", "endtime")
    reached = F.max("endtime").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    joined = episodes.where("starttime <= endtime") \
        .withColumn("begins", F.coalesce(F.col("starttime") > reached, F.lit(True)).cast("bigint")) \
        .withColumn("course", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy(*STAY_KEYS, "treatment", "course") \
        .agg(F.min("starttime").alias("starttime"), F.max("endtime").alias("endtime"), F.count(F.lit(1)).alias("episodes"))
    before = F.lag("endtime").over(of.orderBy("course"))
    return joined.withColumns({"hours": fractional_hours(F.col("starttime"), F.col("endtime")),
                               "hours_off": fractional_hours(before, F.col("starttime"))})


def treatment_response(courses: DataFrame, signs: DataFrame, hours: int = RESPONSE_HOURS) -> DataFrame:
    """Mean of each vital sign in the ``hours`` before and after each course begins.

    ``signs`` are single values: ``icustay_id``, ``charttime``, ``sign`` and ``value``.  The
    moment a course begins counts as after.  Courses without a value on both sides give no row.
    """
    span = F.make_dt_interval(hours=F.lit(hours))
    start = F.col("starttime")
    # Courses are listed under each clock hour they look at, so a value meets only those around it.
    around = courses.select(*STAY_KEYS, "treatment", "course", "starttime", F.explode(
        F.sequence(hour_of(start - span), hour_of(start + span), F.expr("INTERVAL '1' HOUR"))).alias("hour_start"))
    values = signs.select("icustay_id", hour_of(F.col("charttime")).alias("hour_start"), "charttime", "sign", "value")
    early = F.col("charttime") < start
    return around.join(values, ["icustay_id", "hour_start"]) \
        .where((F.col("charttime") >= start - span) & (F.col("charttime") < start + span)) \
        .groupBy(*STAY_KEYS, "treatment", "course", "starttime", F.col("sign").alias("vital_sign")) \
        .agg(F.avg(F.when(early, F.col("value"))).alias("before"), F.avg(F.when(~early, F.col("value"))).alias("after"),
             F.count_if(early).alias("values_before"), F.count_if(~early).alias("values_after")) \
        .where("values_before > 0 AND values_after > 0")


def treatment_forecast(panel: DataFrame, seen: int = SEEN_HOURS, skipped: int = SKIPPED_HOURS,
                       forecast: int = FORECAST_HOURS) -> DataFrame:
    """Per stay and hour the recent vital signs, and whether treatments start or stop later.

    ``panel`` has every hour of each stay (see ``panel.hourly_panel``).  An hour is kept if the
    ``seen`` hours up to it and the ``skipped`` and ``forecast`` hours after it are all there.
    Only the two columns that end in ``_next`` look ahead: a treatment that is off in the last
    skipped hour is ``onset`` if it is on in any forecast hour, else ``off``; one that is on is
    ``wean`` if it is off in any of them, else ``on``.
    """
    hours = Window.partitionBy("icustay_id").orderBy("hour")
    so_far, recent = hours.rowsBetween(Window.unboundedPreceding, 0), hours.rowsBetween(1 - seen, 0)
    later = hours.rowsBetween(skipped + 1, skipped + forecast)

    def sign(name: str) -> list[Column]:
        charted = F.last(F.when(F.col(name).isNotNull(), F.col("hour")), ignorenulls=True).over(so_far)
        return [F.last(name, ignorenulls=True).over(so_far).alias(f"{name}_last"),
                (F.col("hour") - charted).alias(f"{name}_hours_since"), F.avg(name).over(recent).alias(f"{name}_mean")]

    def next_state(name: str) -> Column:
        on = F.max(F.col(name).cast("int")).over(hours.rowsBetween(skipped, skipped)) == 1
        return F.when(on, F.when(F.bool_and(name).over(later), "on").otherwise("wean")) \
            .otherwise(F.when(F.bool_or(name).over(later), "onset").otherwise("off"))

    rows = panel.select(
        *STAY_KEYS, "hour", "ventilated", "vasopressor", *[c for name in VITAL_SIGNS for c in sign(name)],
        next_state("ventilated").alias("ventilation_next"), next_state("vasopressor").alias("vasopressor_next"),
        F.lead("hour", skipped + forecast).over(hours).alias("last_needed"))
    return rows.where((F.col("hour") >= seen - 1) & F.col("last_needed").isNotNull()).drop("last_needed")
