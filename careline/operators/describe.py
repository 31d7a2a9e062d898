"""Descriptions of the cohort: its baseline table, and the weighted words of its notes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Static columns that are described level by level.
STATIC_CHARACTERISTICS = ["gender", "admission_type", "insurance", "first_careunit"]


def characteristics(stays: DataFrame, admissions: DataFrame, vasopressor: DataFrame, ventilation: DataFrame) -> DataFrame:
    """Size, deaths, median age and median ICU hours of each group of ``stays``, which are static records.

    Levels ignore case and outer spaces; stays without a value form a group with a null level,
    so the groups of each characteristic add up to all stays.  The medians are exact: ages are
    capped and ICU times are whole hours, so few different values are counted per group.
    """
    own = admissions.select("hadm_id", "ethnicity", F.coalesce(F.col("hospital_expire_flag") == 1, F.lit(False)).alias("died"))
    rows = stays.join(own, "hadm_id")
    for name, episodes in (("vasopressor", vasopressor), ("ventilation", ventilation)):
        treated = episodes.select("icustay_id").distinct().withColumn(name, F.lit("YES"))
        rows = rows.join(treated, "icustay_id", "left").fillna("NO", [name])
    groups = [F.struct(F.lit("all").alias("characteristic"), F.lit("ALL").alias("level"))] + [
        F.struct(F.lit(c).alias("characteristic"), F.upper(F.trim(c)).alias("level"))
        for c in (*STATIC_CHARACTERISTICS, "ethnicity", "vasopressor", "ventilation")]
    return rows.select("died", "age_adjusted", "icudur", F.inline(F.array(*groups))).groupBy("characteristic", "level").agg(
        F.count(F.lit(1)).alias("stays"), F.count_if("died").alias("deaths"),
        F.median("age_adjusted").alias("age_median"), F.median("icudur").alias("icudur_median"))


def note_terms(notes: DataFrame) -> DataFrame:
    """Words of each stay's notes, weighted by how few of the stays have them.

    Words are the longest runs of letters, in lower case.  ``weight`` is the number of
    ``occurrences`` times the natural logarithm of all stays with any word over those with this one.
    """
    words = F.transform(F.regexp_extract_all("text", F.lit(r"\p{L}+"), F.lit(0)), F.lower)
    counts = notes.select("icustay_id", F.explode(words).alias("term")) \
        .groupBy("icustay_id", "term").agg(F.count(F.lit(1)).alias("occurrences"))
    # Both counts of stays read the occurrences too, so that Spark counts the words once for all three uses.
    found = counts.where("occurrences > 0")
    stays = found.groupBy("term").agg(F.count(F.lit(1)).alias("stays"))
    total = found.agg(F.count_distinct("icustay_id")).scalar()
    return counts.join(stays, "term").select(
        "icustay_id", "term", "occurrences", "stays", (F.col("occurrences") * F.log(total / F.col("stays"))).alias("weight"))
