"""Courses of treatment, the response of vital signs, and the table for forecasting treatment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careline.operators import panel
from careline.operators import treatment as ops
from careline.plans import jobs
from careline.queries.jobs import COHORT_HOURLY_PANEL_SQL, SIGN_EVENTS_SQL
from careline.sources.files import new_run_dir
from careline.sources.tables import Tables, as_tables


def _episodes(t: Tables) -> DataFrame:
    return ops.treatment_episodes(t["drug_durations"], t["ventilation_durations"], t["icustays"])


def treatment_courses(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Continuous courses of each drug and of ventilation per ICU stay, with the time between them."""
    return ops.treatment_courses(_episodes(as_tables(spark, tables_dir)))


_DRUGS = ", ".join(f"'{d}'" for d in ops.DRUG_SERIES)

# A course begins at each start that no other episode reaches from before.
TREATMENT_COURSES_SQL = f"""
WITH durations AS (
  SELECT icustay_id, drug AS treatment, starttime, endtime FROM drug_durations WHERE drug IN ({_DRUGS})
  UNION ALL SELECT icustay_id, 'ventilation', starttime, endtime FROM ventilation_durations),
episodes AS (
  SELECT s.subject_id, s.hadm_id, d.* FROM durations d JOIN icustays s USING (icustay_id)
  WHERE d.starttime BETWEEN s.intime AND s.outtime AND d.endtime BETWEEN s.intime AND s.outtime AND d.starttime <= d.endtime),
starts AS (
  SELECT DISTINCT icustay_id, treatment, starttime FROM episodes e
  WHERE NOT EXISTS (SELECT 1 FROM episodes o WHERE o.icustay_id = e.icustay_id AND o.treatment = e.treatment
                    AND o.starttime < e.starttime AND o.endtime >= e.starttime)),
courses AS (
  SELECT e.subject_id, e.hadm_id, e.icustay_id, e.treatment, s.starttime, max(e.endtime) AS endtime, count(*) AS episodes
  FROM episodes e ASOF JOIN starts s
    ON s.icustay_id = e.icustay_id AND s.treatment = e.treatment AND e.starttime >= s.starttime
  GROUP BY ALL)
SELECT subject_id, hadm_id, icustay_id, treatment, row_number() OVER stay AS course, starttime, endtime, episodes,
       date_diff('microsecond', starttime, endtime) / 3.6e9 AS hours,
       date_diff('microsecond', lag(endtime) OVER stay, starttime) / 3.6e9 AS hours_off
FROM courses WINDOW stay AS (PARTITION BY icustay_id, treatment ORDER BY starttime)
"""


def treatment_response(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Vital signs in the two hours before and after each course of treatment begins."""
    t = as_tables(spark, tables_dir)
    episodes = _episodes(t)
    signs = panel.vital_sign_values(jobs.vital_sign_events(t, episodes), t["d_items"])
    return ops.treatment_response(ops.treatment_courses(episodes), signs)


TREATMENT_RESPONSE_SQL = f"""
WITH signs AS (
  SELECT icustay_id, charttime, value,
         CASE label WHEN 'Heart Rate' THEN 'heart_rate' WHEN 'Respiratory Rate' THEN 'respiratory_rate'
                    WHEN 'O2 saturation pulseoxymetry' THEN 'oxygen_saturation'
                    WHEN 'Non Invasive Blood Pressure systolic' THEN 'systolic_pressure'
                    WHEN 'Temperature Celsius' THEN 'temperature' WHEN 'Temperature Fahrenheit' THEN 'temperature' END AS vital_sign
  FROM ({SIGN_EVENTS_SQL}) WHERE NOT isnan(value))
SELECT c.subject_id, c.hadm_id, c.icustay_id, c.treatment, c.course, c.starttime, s.vital_sign,
       avg(s.value) FILTER (WHERE s.charttime < c.starttime) AS before,
       avg(s.value) FILTER (WHERE s.charttime >= c.starttime) AS after,
       count(*) FILTER (WHERE s.charttime < c.starttime) AS values_before,
       count(*) FILTER (WHERE s.charttime >= c.starttime) AS values_after
FROM ({TREATMENT_COURSES_SQL}) c JOIN signs s ON s.icustay_id = c.icustay_id
WHERE s.vital_sign IS NOT NULL AND s.charttime >= c.starttime - INTERVAL 2 HOUR AND s.charttime < c.starttime + INTERVAL 2 HOUR
GROUP BY ALL HAVING values_before > 0 AND values_after > 0
"""


def cohort_treatment_forecast(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Recent vital signs of each cohort stay by hour, and whether treatments start or stop hours later, as stored."""
    return jobs.cohort_treatment_forecast(spark, tables_dir, new_run_dir(spark, "cohort_treatment_forecast"))


def _forecast_sign_sql(name: str) -> str:
    return (f"arg_max(p.{name}, p.hour) FILTER (WHERE p.{name} IS NOT NULL AND p.hour <= h.hour) AS {name}_last, "
            f"h.hour - max(p.hour) FILTER (WHERE p.{name} IS NOT NULL AND p.hour <= h.hour) AS {name}_hours_since, "
            f"avg(p.{name}) FILTER (WHERE p.hour BETWEEN h.hour - 5 AND h.hour) AS {name}_mean")


def _forecast_state_sql(name: str) -> str:
    later = "FILTER (WHERE p.hour BETWEEN h.hour + 7 AND h.hour + 10)"
    return (f"CASE WHEN bool_or(p.{name}) FILTER (WHERE p.hour = h.hour + 6) "
            f"THEN CASE WHEN bool_and(p.{name}) {later} THEN 'on' ELSE 'wean' END "
            f"ELSE CASE WHEN bool_or(p.{name}) {later} THEN 'onset' ELSE 'off' END END")


COHORT_TREATMENT_FORECAST_SQL = f"""
WITH panel AS MATERIALIZED ({COHORT_HOURLY_PANEL_SQL})
SELECT h.subject_id, h.hadm_id, h.icustay_id, h.hour, h.ventilated, h.vasopressor,
       {", ".join(_forecast_sign_sql(s) for s in panel.VITAL_SIGNS)},
       {_forecast_state_sql("ventilated")} AS ventilation_next, {_forecast_state_sql("vasopressor")} AS vasopressor_next
FROM panel h JOIN panel p ON p.icustay_id = h.icustay_id AND p.hour <= h.hour + 10
WHERE h.hour >= 5
GROUP BY h.subject_id, h.hadm_id, h.icustay_id, h.hour, h.ventilated, h.vasopressor HAVING max(p.hour) = h.hour + 10
"""
