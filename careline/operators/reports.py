"""Data-quality reports over the stay-scoped tables: coverage, conversion, imputation.

Every report aggregates before it joins, so the joins see one row per stay or
item rather than one per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careline.functions.values import METRIC_RULES, UnitRule, convert_units

# Log2 of the slots of the distinct-count sketch; its error is under 1%, and counts of a
# few hundred are exact but for rare collisions.
SKETCH_LOG_SIZE = 14
# Accuracy of the approximate percentiles; the rank error is at most rows / accuracy,
# here 0.1% of an item's rows, well inside a 1% review tolerance.
PERCENTILE_ACCURACY = 1_000
PERCENTILES = (0.05, 0.5, 0.95)


def unit_conversion_summary(stay_rows: DataFrame,
                            rules: tuple[UnitRule, ...] = METRIC_RULES) -> DataFrame:
    """Per item and recorded unit: the unit it becomes, rows, and rows whose value is null after conversion.

    ``stay_rows`` are stay chart rows before conversion (text values).  The new
    unit depends on the recorded unit alone, so grouping by both keeps one row
    per item and recorded unit.
    """
    rows = convert_units(
        stay_rows.select("itemid", F.col("valueuom").alias("source_unit"), "value", "valueuom"),
        rules=rules,
    )
    return rows.groupBy("itemid", "source_unit", "valueuom").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )


def stay_event_counts(icustays: DataFrame, chart: DataFrame, labs: DataFrame,
                      notes: DataFrame) -> DataFrame:
    """Per ICU stay, attached chart rows, lab rows and notes (0 when none)."""
    def per_stay(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("icustay_id").agg(F.count(F.lit(1)).alias(name))

    out = icustays.select("icustay_id", "subject_id", "hadm_id")
    for df, name in ((chart, "chart_rows"), (labs, "lab_rows"), (notes, "note_rows")):
        out = out.join(per_stay(df, name), "icustay_id", "left")
    return out.select(
        "icustay_id", "subject_id", "hadm_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("chart_rows", "lab_rows", "note_rows")],
    )


def imputation_summary(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per item with a rule: rows, rows whose value the rule replaces, and null values.

    A replaced value counts even when the replacement equals the old value.
    """
    r = ranges.select("itemid", "valid_low", "valid_high", "impute")
    joined = events.select("itemid", "value").join(r, "itemid", "inner")
    replaced = F.isnan("value") | (F.col("value") < F.col("valid_low")) | (
        F.col("value") > F.col("valid_high"))
    return joined.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNotNull() & F.coalesce(replaced, F.lit(False))).alias("imputed"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )


def item_coverage(events: DataFrame) -> DataFrame:
    """Per item: rows, distinct stays, distinct patients, first and last chart time."""
    # Distinct counts copy their input, so they run over one row per item and stay.
    per_stay = events.groupBy("itemid", "icustay_id", "subject_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("charttime").alias("first_time"),
        F.max("charttime").alias("last_time"),
    )
    return per_stay.groupBy("itemid").agg(
        F.sum("rows").alias("rows"),
        F.count_distinct("icustay_id").alias("stays"),
        F.count_distinct("subject_id").alias("patients"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


def item_value_quantiles(events: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per item: exact count of real values and approximate 5th, 50th and 95th percentiles."""
    real = events.where(F.col("value").isNotNull() & ~F.isnan("value"))
    agg = real.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("value", list(PERCENTILES), accuracy).alias("q"),
    )
    return agg.select(
        "itemid", "rows",
        F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"),
    )


def distinct_patients_per_item(chartevents: DataFrame, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Per item: exact row count and approximate number of distinct patients."""
    return chartevents.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("subject_id", log_size)).alias("patients"),
    )

