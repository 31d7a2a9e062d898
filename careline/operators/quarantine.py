"""Rows that the stay filters reject, each with the reason it was rejected.

Kept rows and quarantined rows together are exactly the input, so a loader can
account for every record it received.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careline.functions.keys import spread_null_key
from careline.operators.extract import LAB_LOOKBACK, contained, positive_number

# Reasons a chart row is rejected, in the order they are tested.
CHART_REASONS = ("no_stay", "open_stay", "outside_stay", "error", "no_number")
# Reasons a lab row attaches to no stay, in the order they are tested.
LAB_REASONS = ("no_stay", "not_positive", "outside_window")


def chart_reason(stay_found: Column, intime: Column, outtime: Column, charttime: Column,
                 error: Column, valuenum: Column) -> Column:
    """First failing test of a chart row against its stay, or null when the row is kept."""
    return (
        F.when(~stay_found, F.lit("no_stay"))
        .when(outtime.isNull(), F.lit("open_stay"))
        .when(~F.coalesce(charttime.between(intime, outtime), F.lit(False)), F.lit("outside_stay"))
        .when(error.eqNullSafe(1), F.lit("error"))
        .when(valuenum.isNull(), F.lit("no_number"))
    )


def classify_chart_rows(chartevents: DataFrame, icustays: DataFrame) -> DataFrame:
    """Every chart row with the stay's ``hadm_id`` and a ``reason`` (null for kept rows).

    Stay ids are unique, so the left join neither adds nor removes rows.  Rows
    without a stay id are spread over the shuffle instead of all landing in one
    partition.
    """
    st = icustays.select(
        F.col("icustay_id").alias("_stay"), F.col("hadm_id").alias("_stay_hadm"),
        "intime", "outtime",
    )
    ev = chartevents.withColumn(
        "_join_stay", spread_null_key(F.col("icustay_id"), F.col("row_id"), F.col("charttime")))
    joined = ev.join(
        st, (ev["_join_stay"] == st["_stay"]) & ev["icustay_id"].isNotNull(), "left")
    reason = chart_reason(
        F.col("_stay").isNotNull(), F.col("intime"), F.col("outtime"), F.col("charttime"),
        F.col("error"), F.col("valuenum"),
    )
    return joined.select(*chartevents.columns, F.col("_stay_hadm").alias("stay_hadm_id"),
                         reason.alias("reason"))


def chart_events_quarantine(chartevents: DataFrame, icustays: DataFrame) -> DataFrame:
    """Chart rows the stay filter drops, repeats included, with the first failing reason."""
    return classify_chart_rows(chartevents, icustays).where(F.col("reason").isNotNull()).select(
        "row_id", "reason"
    )


def lab_events_quarantine(labevents: DataFrame, icustays: DataFrame,
                          lookback: str = LAB_LOOKBACK) -> DataFrame:
    """Lab rows that attach to no stay: no stay of the admission, not positive, or outside every window.

    The stay windows of an admission (a handful) are gathered into one array first, so
    each result meets one row and is shuffled once at most, and the join may still split
    a hot admission across tasks.  Results without an admission are spread over the shuffle.
    """
    windows = icustays.where(F.col("hadm_id").isNotNull()).groupBy(F.col("hadm_id").alias("_hadm")).agg(
        F.collect_list(F.struct((F.col("intime") - F.expr(f"INTERVAL {lookback}")).alias("start"),
                                F.col("outtime").alias("end"))).alias("_windows")) \
        .withColumn("_spread", F.xxhash64("_hadm"))
    lab = labevents.select(
        "row_id", "hadm_id", "charttime", "valuenum",
        spread_null_key(F.col("hadm_id"), F.col("row_id")).alias("_join_hadm"))
    # Adaptive execution splits a hot key only between two plain shuffles.  Without the second
    # key the windows would stay as their grouping left them.
    joined = lab.join(windows, (lab["_join_hadm"] == windows["_hadm"]) & lab["hadm_id"].isNotNull()
                      & (F.xxhash64(lab["_join_hadm"]) == windows["_spread"]), "left")
    in_window = F.exists("_windows", lambda w: F.coalesce(
        F.col("charttime").between(w["start"], w["end"]), F.lit(False)))
    reason = (
        F.when(F.col("_hadm").isNull(), F.lit("no_stay"))
        .when(~positive_number(F.col("valuenum")), F.lit("not_positive"))
        .when(~in_window, F.lit("outside_window"))
    )
    return joined.select("row_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def episode_boundary_rejects(drug_durations: DataFrame, ventilation_durations: DataFrame,
                             icustays: DataFrame) -> DataFrame:
    """Episodes of known stays that the containment rule drops.

    Drug and ventilation episodes are unioned before the single stay join.
    ``source`` is the drug text or ``ventilation``; ``num`` the episode number.
    """
    drugs = drug_durations.select(
        F.col("drug").alias("source"), "icustay_id", F.col("vasonum").alias("num"),
        "starttime", "endtime",
    )
    vents = ventilation_durations.select(
        F.lit("ventilation").alias("source"), "icustay_id", F.col("ventnum").alias("num"),
        "starttime", "endtime",
    )
    episodes = drugs.unionByName(vents)
    st = icustays.select(F.col("icustay_id").alias("_stay"), "intime", "outtime")
    joined = episodes.join(st, episodes["icustay_id"] == st["_stay"], "inner")
    return joined.where(
        ~contained(F.col("starttime"), F.col("endtime"), F.col("intime"), F.col("outtime"))
    ).select("source", "icustay_id", "num", "starttime", "endtime")
