"""Jobs and exports as queries: each run stores its tables in a new folder under the
session's shared storage root and returns the rows the job promises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careline import schemas
from careline.operators import cohort as cohort_ops
from careline.operators import extract, hourly
from careline.plans import jobs
from careline.queries.aggregates import HOURLY_DRUG_STARTS_SQL, HOURLY_LAB_MEASUREMENTS_SQL, HOURLY_MEASUREMENTS_SQL
from careline.queries.cohort import COHORT_HOURLY_MEASUREMENTS_SQL, COHORT_SQL
from careline.queries.extraction import EPISODES_VASOPRESSOR_SQL, EPISODES_VENTILATION_SQL
from careline.queries.sql_parts import STAY_CHART_EVENTS_CTE
from careline.sources.files import export_csv, new_run_dir
from careline.sources.tables import Tables, as_tables


def csv_export(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Hourly vasopressor start counts written to a new CSV folder and read back."""
    t = as_tables(spark, tables_dir)
    counts = hourly.hourly_starts(
        extract.drug_episodes(t["drug_durations"], t["icustays"], "vasopressor"), "vasonum")
    path = new_run_dir(spark, "csv_export") + "/hourly_drug_starts.csv"
    return export_csv(counts, path, schemas.HOURLY_STARTS)


CSV_EXPORT_SQL = HOURLY_DRUG_STARTS_SQL


def cohort_csv_export(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """The study cohort written to a new CSV folder and read back."""
    t = as_tables(spark, tables_dir)
    study = cohort_ops.cohort(cohort_ops.patient_static(t["icustays"], t["admissions"], t["patients"]))
    path = new_run_dir(spark, "cohort_csv_export") + "/cohort.csv"
    return export_csv(study, path, schemas.PATIENT_STATIC)


COHORT_CSV_EXPORT_SQL = COHORT_SQL


def chart_hourly_job(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Raw chart events to stored stay events and the stored hourly table (returned)."""
    return jobs.chart_hourly_job(spark, tables_dir, new_run_dir(spark, "chart_hourly_job"))


CHART_HOURLY_JOB_SQL = HOURLY_MEASUREMENTS_SQL


def lab_hourly_job(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Raw lab results to stored stay lab events and the stored hourly lab table (returned)."""
    return jobs.lab_hourly_job(spark, tables_dir, new_run_dir(spark, "lab_hourly_job"))


LAB_HOURLY_JOB_SQL = HOURLY_LAB_MEASUREMENTS_SQL


def vasopressor_csv_job(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Vasopressor episodes to hourly start counts written as CSV (read back)."""
    return jobs.vasopressor_csv_job(spark, tables_dir, new_run_dir(spark, "vasopressor_csv_job"))


VASOPRESSOR_CSV_JOB_SQL = HOURLY_DRUG_STARTS_SQL


def cohort_job(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Store the static stay table and return the study cohort."""
    return jobs.cohort_job(spark, tables_dir, new_run_dir(spark, "cohort_job"))


COHORT_JOB_SQL = COHORT_SQL


def feature_extraction_job(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """The whole extraction restricted to the cohort; returns the cohort's hourly rows."""
    return jobs.feature_extraction_job(spark, tables_dir, new_run_dir(spark, "feature_extraction_job"))


FEATURE_EXTRACTION_JOB_SQL = COHORT_HOURLY_MEASUREMENTS_SQL


def derived_tables_build(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """All extraction results stored under their names; one row per stored table."""
    return jobs.derived_tables_build(spark, tables_dir, new_run_dir(spark, "derived_tables_build"))


def features_from_derived_tables(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """The feature job over stored extraction tables, which are built first; returns the hourly rows of all stays."""
    folder = new_run_dir(spark, "features_from_derived_tables")
    jobs.store_feature_inputs(spark, tables_dir, f"{folder}/derived")
    return jobs.features_from_derived_tables(spark, f"{folder}/derived", f"{folder}/features",
                                             as_tables(spark, tables_dir)["variable_ranges"])


FEATURES_FROM_DERIVED_TABLES_SQL = HOURLY_MEASUREMENTS_SQL


def cohort_hourly_panel(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Every hour of every cohort stay with its vital signs and treatment status, as stored."""
    return jobs.cohort_hourly_panel(spark, tables_dir, new_run_dir(spark, "cohort_hourly_panel"))


SIGN_EVENTS_SQL = f"""
SELECT e.icustay_id, e.charttime, date_trunc('hour', e.charttime) AS hour_start, i.label,
       CASE WHEN r.level2 IS NOT NULL AND (isnan(e.value) OR e.value < r.valid_low OR e.value > r.valid_high)
            THEN r.impute ELSE e.value END AS value
FROM ({STAY_CHART_EVENTS_CTE}) e
JOIN d_items i ON i.itemid = e.itemid
LEFT JOIN variable_ranges r ON r.level2 = i.label
WHERE e.value IS NOT NULL AND e.valueuom IS NOT NULL AND e.subject_id IS NOT NULL AND e.hadm_id IS NOT NULL
"""

COHORT_HOURLY_PANEL_SQL = f"""
WITH stays AS ({COHORT_SQL}),
hours AS (
  SELECT subject_id, hadm_id, icustay_id, date_trunc('hour', intime) AS first_hour,
         unnest(generate_series(date_trunc('hour', intime), date_trunc('hour', outtime), INTERVAL 1 HOUR)) AS hour_start
  FROM stays),
signs AS (
  SELECT icustay_id, hour_start,
         avg(value) FILTER (WHERE label = 'Heart Rate') AS heart_rate,
         avg(value) FILTER (WHERE label = 'Respiratory Rate') AS respiratory_rate,
         avg(value) FILTER (WHERE label = 'O2 saturation pulseoxymetry') AS oxygen_saturation,
         avg(value) FILTER (WHERE label = 'Non Invasive Blood Pressure systolic') AS systolic_pressure,
         avg(value) FILTER (WHERE label IN ('Temperature Celsius', 'Temperature Fahrenheit')) AS temperature
  FROM ({SIGN_EVENTS_SQL}) WHERE NOT isnan(value) GROUP BY ALL)
SELECT h.subject_id, h.hadm_id, h.icustay_id, CAST(date_diff('hour', h.first_hour, h.hour_start) AS BIGINT) AS hour,
       h.hour_start, s.heart_rate, s.respiratory_rate, s.oxygen_saturation, s.systolic_pressure, s.temperature,
       EXISTS (SELECT 1 FROM ({EPISODES_VASOPRESSOR_SQL}) v WHERE v.icustay_id = h.icustay_id AND v.starttime <= v.endtime
               AND v.starttime < h.hour_start + INTERVAL 1 HOUR AND v.endtime >= h.hour_start) AS vasopressor,
       EXISTS (SELECT 1 FROM ({EPISODES_VENTILATION_SQL}) v WHERE v.icustay_id = h.icustay_id AND v.starttime <= v.endtime
               AND v.starttime < h.hour_start + INTERVAL 1 HOUR AND v.endtime >= h.hour_start) AS ventilated
FROM hours h LEFT JOIN signs s ON s.icustay_id = h.icustay_id AND s.hour_start = h.hour_start
"""


def cohort_mortality_risk(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Expected hospital mortality of each cohort stay, from its first day."""
    return jobs.cohort_mortality_risk(spark, tables_dir, new_run_dir(spark, "cohort_mortality_risk"))
