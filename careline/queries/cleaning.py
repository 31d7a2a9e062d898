"""Plausibility rules, value replacement and the range audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careline.operators import cleaning, extract
from careline.queries.sql_parts import (
    ITEM_RANGES_CTE,
    STAY_CHART_EVENTS_CTE,
    STAY_LAB_EVENTS_CTE,
    imputed_sql,
)
from careline.sources.tables import Tables, as_tables


def per_item_rules(t: Tables, per_label: str = "last") -> DataFrame:
    """Per-item plausibility rules from the item dictionary and the rule table of ``t``."""
    return cleaning.item_ranges(t["d_items"], cleaning.range_rules(t["variable_ranges"]), per_label)


def range_rules(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """The plausibility rules, failing when a label occurs twice."""
    return cleaning.range_rules(as_tables(spark, tables_dir)["variable_ranges"])


RANGE_RULES_SQL = """
SELECT level2, outlier_low, valid_low, impute, valid_high, outlier_high FROM variable_ranges
"""


def item_ranges(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Each rule attached to the highest item id carrying its label."""
    return per_item_rules(as_tables(spark, tables_dir), "last")


ITEM_RANGES_SQL = ITEM_RANGES_CTE


def item_ranges_all(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Each rule attached to every item carrying its label."""
    return per_item_rules(as_tables(spark, tables_dir), "all")


ITEM_RANGES_ALL_SQL = """
SELECT d.itemid, r.valid_low, r.valid_high, r.impute
FROM d_items d JOIN variable_ranges r ON d.label = r.level2
"""


def imputed_chart_events(t: Tables) -> DataFrame:
    """Stay chart events cleaned with the per-item rules."""
    events = extract.stay_chart_events(t["chartevents"], t["icustays"])
    return cleaning.impute_outliers(events, per_item_rules(t))


def impute_outliers(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Stay chart events with NaN and implausible values replaced, every row kept."""
    return imputed_chart_events(as_tables(spark, tables_dir))


IMPUTE_OUTLIERS_SQL = imputed_sql(STAY_CHART_EVENTS_CTE)


def imputed_lab_events(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Stay lab results with NaN and implausible values replaced, every row kept."""
    t = as_tables(spark, tables_dir)
    events = extract.stay_lab_events(t["labevents"], t["icustays"])
    return cleaning.impute_outliers(events, per_item_rules(t))


_STAY_LABS = f"SELECT subject_id, hadm_id, icustay_id, charttime, itemid, value, valueuom FROM ({STAY_LAB_EVENTS_CTE})"
IMPUTED_LAB_EVENTS_SQL = imputed_sql(_STAY_LABS)


def range_audit(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Cleaned rows of the audited item at or above the audit threshold."""
    return cleaning.range_audit(imputed_chart_events(as_tables(spark, tables_dir)))


RANGE_AUDIT_SQL = f"""
SELECT * FROM ({IMPUTE_OUTLIERS_SQL})
WHERE itemid = {cleaning.AUDIT_ITEM} AND coalesce(value, 0) >= {cleaning.AUDIT_THRESHOLD}
  AND NOT isnan(coalesce(value, 0))
"""


def uncleaned_items(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Measured items that no plausibility rule cleans, with the rule that almost names them."""
    t = as_tables(spark, tables_dir)
    chart = extract.chart_rows_in_stays(t["chartevents"], t["icustays"]).select("itemid", "icustay_id")
    labs = extract.stay_lab_events(t["labevents"], t["icustays"]).select("itemid", "icustay_id")
    return cleaning.uncleaned_items(chart.unionByName(labs), t["d_items"], cleaning.range_rules(t["variable_ranges"]))


UNCLEANED_ITEMS_SQL = f"""
WITH events AS (
  SELECT itemid, icustay_id FROM ({STAY_CHART_EVENTS_CTE}) UNION ALL SELECT itemid, icustay_id FROM ({STAY_LAB_EVENTS_CTE})),
found AS (SELECT itemid, count(*) AS event_rows, count(DISTINCT icustay_id) AS stays FROM events
          WHERE itemid NOT IN (SELECT itemid FROM ({ITEM_RANGES_CTE})) GROUP BY itemid)
SELECT f.itemid, i.label, f.event_rows, f.stays,
       (SELECT r.level2 FROM variable_ranges r
        WHERE lower(regexp_replace(trim(r.level2), ' +', ' ', 'g')) = lower(regexp_replace(trim(i.label), ' +', ' ', 'g'))
        ORDER BY r.level2 <> i.label, r.level2 LIMIT 1) AS near_rule
FROM found f LEFT JOIN d_items i ON i.itemid = f.itemid
"""
