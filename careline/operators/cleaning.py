"""Plausibility rules and replacement of implausible values.

Rules are keyed by a variable label; each label names the items it cleans.  The
rule table and the item dictionary are fixed-size lookup tables, so after the
label join the per-item rules are small and the planner broadcasts them into
the event join; the events themselves are never shuffled for cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RULE_COLUMNS = ["level2", "outlier_low", "valid_low", "impute", "valid_high", "outlier_high"]

# Default item and threshold of the range audit.
AUDIT_ITEM = 301013
AUDIT_THRESHOLD = 300.0


class DuplicateRuleError(ValueError):
    """Two plausibility rules share one label."""


def range_rules(variable_ranges: DataFrame) -> DataFrame:
    """The plausibility rules with bounds as doubles, failing on a repeated label.

    A repeated ``level2`` would multiply events in the rule join, so evaluation
    raises an error instead of returning rows.  The check is part of the plan
    (``raise_error``) and costs no separate job.
    """
    per_label = Window.partitionBy("level2")
    return variable_ranges.select(
        F.col("level2"),
        *[F.col(c).cast("double").alias(c) for c in RULE_COLUMNS[1:]],
        F.count(F.lit(1)).over(per_label).alias("_copies"),
    ).select(
        F.when(F.col("_copies") > 1, F.raise_error(
            F.concat(F.lit("repeated plausibility rule label: "), F.col("level2"))
        )).otherwise(F.col("level2")).alias("level2"),
        *RULE_COLUMNS[1:],
    )


def assert_unique_rules(variable_ranges: DataFrame) -> None:
    """Raise DuplicateRuleError when a rule label occurs twice (one tiny job over the rule table)."""
    repeated = (variable_ranges.groupBy("level2").count().where(F.col("count") > 1)
                .select("level2").limit(1).collect())
    if repeated:
        raise DuplicateRuleError(f"repeated plausibility rule label: {repeated[0]['level2']!r}")


def item_ranges(d_items: DataFrame, rules: DataFrame, per_label: str = "last") -> DataFrame:
    """Per-item rules: ``itemid, valid_low, valid_high, impute``.

    A rule matches items whose label equals its ``level2`` exactly (case and
    spaces count; null labels match nothing).  With ``per_label="last"`` only the
    highest item id of a shared label gets the rule; with ``"all"`` every one does.
    """
    if per_label not in ("last", "all"):
        raise ValueError("per_label must be 'last' or 'all'")
    items = d_items.where(F.col("label").isNotNull()).select("itemid", "label")
    if per_label == "last":
        items = items.groupBy("label").agg(F.max("itemid").alias("itemid"))
    return items.join(rules, items["label"] == rules["level2"], "inner").select(
        "itemid", "valid_low", "valid_high", "impute"
    )


def imputed_value(value, valid_low, valid_high, impute):
    """``impute`` when the value is NaN or outside ``[valid_low, valid_high]``; nulls stay null.

    Spark orders NaN above every number, so NaN is tested explicitly.  Rows
    without a rule (null bounds) keep their value.
    """
    has_rule = valid_low.isNotNull() | valid_high.isNotNull()
    outside = F.isnan(value) | (value < valid_low) | (value > valid_high)
    return F.when(has_rule & value.isNotNull() & F.coalesce(outside, F.lit(False)), impute) \
        .otherwise(value)


def impute_outliers(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Replace NaN and out-of-range values by the item's replacement value, keeping every row.

    ``ranges`` holds at most one row per item (see :func:`item_ranges`), so the
    left join neither adds nor removes rows.  Units are not consulted.  Applying
    it twice gives the same rows as once.
    """
    r = ranges.select(
        F.col("itemid").alias("_itemid"), "valid_low", "valid_high", "impute"
    )
    joined = events.join(r, events["itemid"] == r["_itemid"], "left")
    value = imputed_value(F.col("value"), F.col("valid_low"), F.col("valid_high"), F.col("impute"))
    return joined.select(*[value.alias(c) if c == "value" else F.col(c) for c in events.columns])


def range_audit(events: DataFrame, itemid: int = AUDIT_ITEM,
                threshold: float = AUDIT_THRESHOLD) -> DataFrame:
    """Rows of one item whose value is at or above ``threshold``; a null value counts as 0.

    NaN never qualifies: Spark orders NaN above every number, so it is excluded
    explicitly to keep the comparison numeric.
    """
    value = F.coalesce(F.col("value"), F.lit(0.0))
    return events.where((F.col("itemid") == itemid) & (value >= threshold) & ~F.isnan(value))


def uncleaned_items(events: DataFrame, d_items: DataFrame, rules: DataFrame) -> DataFrame:
    """Items of ``events`` that no rule cleans, and the rule whose label is theirs but for case and spaces.

    ``events`` need ``itemid`` and ``icustay_id``.  Of several near rules, the one that equals
    the label goes first, then the first by code point.
    """
    plain = lambda c: F.lower(F.regexp_replace(F.trim(c), " +", " "))
    # One row per item and stay first, so the distinct count moves little.
    found = events.groupBy("itemid", "icustay_id").agg(F.count(F.lit(1)).alias("event_rows")) \
        .groupBy("itemid").agg(F.sum("event_rows").alias("event_rows"), F.count_if(F.col("icustay_id").isNotNull()).alias("stays")) \
        .join(item_ranges(d_items, rules), "itemid", "left_anti")
    labels = d_items.select("itemid", "label")
    near = labels.join(rules.select("level2"), plain("label") == plain("level2")).groupBy("itemid") \
        .agg(F.min(F.struct(F.col("level2") != F.col("label"), "level2"))["level2"].alias("near_rule"))
    return found.join(labels, "itemid", "left").join(near, "itemid", "left") \
        .select("itemid", "label", "event_rows", "stays", "near_rule")
