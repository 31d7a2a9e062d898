"""Data-quality reports and quarantines over the stay-scoped tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careline.operators import extract, quarantine, reports
from careline.queries.cleaning import per_item_rules
from careline.queries.extraction import STAY_NOTES_CTE
from careline.queries.sql_parts import (
    ITEM_RANGES_CTE,
    STAY_CHART_EVENTS_CTE,
    STAY_LAB_EVENTS_CTE,
    converted_unit_sql,
    converted_value_sql,
)
from careline.sources.tables import Tables, as_tables


def unit_conversion_summary(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Stay chart events per item and recorded unit, with the unit each becomes."""
    t = as_tables(spark, tables_dir)
    return reports.unit_conversion_summary(extract.chart_rows_in_stays(t["chartevents"], t["icustays"]))


UNIT_CONVERSION_SUMMARY_SQL = f"""
SELECT c.itemid, c.valueuom AS source_unit, {converted_unit_sql('c.valueuom')} AS valueuom,
       CAST(count(*) AS BIGINT) AS "rows",
       CAST(count(*) FILTER (WHERE {converted_value_sql('c.value', 'c.valueuom')} IS NULL) AS BIGINT)
         AS null_values
FROM chartevents c JOIN icustays s ON c.icustay_id = s.icustay_id
WHERE c.charttime BETWEEN s.intime AND s.outtime
  AND c.error IS DISTINCT FROM 1 AND c.valuenum IS NOT NULL
GROUP BY c.itemid, c.valueuom
"""


def stay_event_counts(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Per ICU stay, how many chart events, lab results and notes attach to it."""
    t = as_tables(spark, tables_dir)
    return reports.stay_event_counts(
        t["icustays"],
        extract.chart_rows_in_stays(t["chartevents"], t["icustays"]),
        extract.stay_lab_events(t["labevents"], t["icustays"]),
        extract.stay_notes(t["noteevents"], t["icustays"]),
    )


STAY_EVENT_COUNTS_SQL = f"""
SELECT s.icustay_id, s.subject_id, s.hadm_id,
       CAST(coalesce(c.n, 0) AS BIGINT) AS chart_rows,
       CAST(coalesce(l.n, 0) AS BIGINT) AS lab_rows,
       CAST(coalesce(n.n, 0) AS BIGINT) AS note_rows
FROM icustays s
LEFT JOIN (SELECT icustay_id, count(*) AS n FROM ({STAY_CHART_EVENTS_CTE}) GROUP BY 1) c
  ON c.icustay_id = s.icustay_id
LEFT JOIN (SELECT icustay_id, count(*) AS n FROM ({STAY_LAB_EVENTS_CTE}) GROUP BY 1) l
  ON l.icustay_id = s.icustay_id
LEFT JOIN (SELECT icustay_id, count(*) AS n FROM ({STAY_NOTES_CTE}) GROUP BY 1) n
  ON n.icustay_id = s.icustay_id
"""


def imputation_summary(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Per cleaned item, how many stay chart values the rules replace."""
    t = as_tables(spark, tables_dir)
    return reports.imputation_summary(
        extract.stay_chart_events(t["chartevents"], t["icustays"]), per_item_rules(t)
    )


IMPUTATION_SUMMARY_SQL = f"""
SELECT e.itemid, CAST(count(*) AS BIGINT) AS "rows",
       CAST(count(*) FILTER (WHERE e.value IS NOT NULL
            AND (isnan(e.value) OR e.value < r.valid_low OR e.value > r.valid_high)) AS BIGINT) AS imputed,
       CAST(count(*) FILTER (WHERE e.value IS NULL) AS BIGINT) AS null_values
FROM ({STAY_CHART_EVENTS_CTE}) e JOIN ({ITEM_RANGES_CTE}) r ON e.itemid = r.itemid
GROUP BY e.itemid
"""


def item_coverage(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Per charted item: rows, stays, patients and time range inside ICU stays."""
    t = as_tables(spark, tables_dir)
    return reports.item_coverage(extract.chart_rows_in_stays(t["chartevents"], t["icustays"]))


ITEM_COVERAGE_SQL = f"""
SELECT itemid, CAST(count(*) AS BIGINT) AS "rows",
       CAST(count(DISTINCT icustay_id) AS BIGINT) AS stays,
       CAST(count(DISTINCT subject_id) AS BIGINT) AS patients,
       min(charttime) AS first_time, max(charttime) AS last_time
FROM ({STAY_CHART_EVENTS_CTE}) GROUP BY itemid
"""


def item_value_quantiles_approx(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each item's stay chart values."""
    t = as_tables(spark, tables_dir)
    return reports.item_value_quantiles(extract.stay_chart_events(t["chartevents"], t["icustays"]))


def distinct_patients_per_item_approx(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Exact rows and approximate distinct patients of each item over all chart rows."""
    return reports.distinct_patients_per_item(as_tables(spark, tables_dir)["chartevents"])


# ---------------------------------------------------------------- quarantines


def chart_events_quarantine(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Chart rows rejected by the stay filter, each with its first failing reason."""
    t = as_tables(spark, tables_dir)
    return quarantine.chart_events_quarantine(t["chartevents"], t["icustays"])


CHART_EVENTS_QUARANTINE_SQL = """
SELECT row_id, reason FROM (
  SELECT c.row_id,
         CASE WHEN s.icustay_id IS NULL THEN 'no_stay'
              WHEN s.outtime IS NULL THEN 'open_stay'
              WHEN NOT coalesce(c.charttime BETWEEN s.intime AND s.outtime, false) THEN 'outside_stay'
              WHEN c.error = 1 THEN 'error'
              WHEN c.valuenum IS NULL THEN 'no_number'
         END AS reason
  FROM chartevents c LEFT JOIN icustays s ON c.icustay_id = s.icustay_id
) WHERE reason IS NOT NULL
"""


def lab_events_quarantine(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Lab results that attach to no ICU stay, each with its reason."""
    t = as_tables(spark, tables_dir)
    return quarantine.lab_events_quarantine(t["labevents"], t["icustays"])


LAB_EVENTS_QUARANTINE_SQL = """
SELECT row_id, reason FROM (
  SELECT l.row_id,
         CASE WHEN NOT EXISTS (SELECT 1 FROM icustays s WHERE s.hadm_id = l.hadm_id) THEN 'no_stay'
              WHEN l.valuenum IS NULL OR isnan(l.valuenum) OR l.valuenum <= 0 THEN 'not_positive'
              WHEN NOT EXISTS (SELECT 1 FROM icustays s WHERE s.hadm_id = l.hadm_id
                     AND l.charttime BETWEEN s.intime - INTERVAL 6 HOUR AND s.outtime) THEN 'outside_window'
         END AS reason
  FROM labevents l
) WHERE reason IS NOT NULL
"""


def episode_boundary_rejects(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Episodes of known stays dropped for crossing a stay bound or lacking an end."""
    t = as_tables(spark, tables_dir)
    return quarantine.episode_boundary_rejects(
        t["drug_durations"], t["ventilation_durations"], t["icustays"]
    )


EPISODE_BOUNDARY_REJECTS_SQL = """
SELECT e.source, e.icustay_id, e.num, e.starttime, e.endtime
FROM (SELECT drug AS source, icustay_id, vasonum AS num, starttime, endtime FROM drug_durations
      UNION ALL
      SELECT 'ventilation', icustay_id, ventnum, starttime, endtime FROM ventilation_durations) e
JOIN icustays s ON e.icustay_id = s.icustay_id
WHERE NOT coalesce(e.starttime BETWEEN s.intime AND s.outtime
                   AND e.endtime BETWEEN s.intime AND s.outtime, false)
"""


def lab_unit_conversion_summary(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Lab results of each stay window per item and recorded unit, with the unit each becomes.

    Counts the positive results inside a stay window before repeats are removed,
    like the chart version counts stay chart rows.
    """
    t = as_tables(spark, tables_dir)
    rows = extract.lab_rows_in_stays(t["labevents"], t["icustays"])
    return reports.unit_conversion_summary(rows)


LAB_UNIT_CONVERSION_SUMMARY_SQL = f"""
SELECT l.itemid, l.valueuom AS source_unit, {converted_unit_sql('l.valueuom')} AS valueuom,
       CAST(count(*) AS BIGINT) AS "rows",
       CAST(count(*) FILTER (WHERE {converted_value_sql('l.value', 'l.valueuom')} IS NULL) AS BIGINT)
         AS null_values
FROM labevents l JOIN icustays s ON l.hadm_id = s.hadm_id
WHERE l.charttime BETWEEN s.intime - INTERVAL 6 HOUR AND s.outtime
  AND l.valuenum > 0 AND NOT isnan(l.valuenum)
GROUP BY l.itemid, l.valueuom
"""
