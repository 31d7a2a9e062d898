"""Hourly and daily aggregates of measurements and treatment starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careline.operators import extract, hourly
from careline.operators.cleaning import impute_outliers
from careline.queries.cleaning import (
    IMPUTE_OUTLIERS_SQL,
    IMPUTED_LAB_EVENTS_SQL,
    imputed_chart_events,
    per_item_rules,
)
from careline.queries.extraction import EPISODES_VASOPRESSOR_SQL, EPISODES_VENTILATION_SQL
from careline.queries.sql_parts import STAY_LAB_EVENTS_CTE, bucket_sql, hourly_starts_sql
from careline.sources.tables import Tables, as_tables


def hourly_measurements(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Hourly sum, mean and count of each cleaned measurement per stay, item and unit."""
    return hourly.hourly_measurements(imputed_chart_events(as_tables(spark, tables_dir)))


HOURLY_MEASUREMENTS_SQL = bucket_sql(IMPUTE_OUTLIERS_SQL, "1 hour")


def daily_measurements(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Calendar-day sum, mean and count of each cleaned measurement per stay, item and unit."""
    return hourly.daily_measurements(imputed_chart_events(as_tables(spark, tables_dir)))


DAILY_MEASUREMENTS_SQL = bucket_sql(IMPUTE_OUTLIERS_SQL, "1 day")


def hourly_lab_measurements(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Hourly sum, mean and count of each stay lab result (not cleaned) per item and unit."""
    t = as_tables(spark, tables_dir)
    return hourly.hourly_measurements(extract.stay_lab_events(t["labevents"], t["icustays"]))


HOURLY_LAB_MEASUREMENTS_SQL = bucket_sql(
    f"SELECT subject_id, hadm_id, icustay_id, charttime, itemid, value, valueuom FROM ({STAY_LAB_EVENTS_CTE})",
    "1 hour",
)


def hourly_drug_starts(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Vasopressor episodes starting in each clock hour of each stay."""
    t = as_tables(spark, tables_dir)
    episodes = extract.drug_episodes(t["drug_durations"], t["icustays"], "vasopressor")
    return hourly.hourly_starts(episodes, "vasonum")


HOURLY_DRUG_STARTS_SQL = hourly_starts_sql(EPISODES_VASOPRESSOR_SQL, "vasonum")


def hourly_ventilation_starts(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Ventilation episodes starting in each clock hour of each stay."""
    t = as_tables(spark, tables_dir)
    episodes = extract.ventilation_episodes(t["ventilation_durations"], t["icustays"])
    return hourly.hourly_starts(episodes, "ventnum")


HOURLY_VENTILATION_STARTS_SQL = hourly_starts_sql(EPISODES_VENTILATION_SQL, "ventnum")


def hourly_drug_starts_by_drug(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Episodes starting per clock hour of each stay, for every drug series at once.

    One pass over the duration table grouped by drug, instead of one job per drug.
    """
    t = as_tables(spark, tables_dir)
    episodes = extract.stay_episodes(
        t["drug_durations"].where(F.col("drug").isNotNull()), t["icustays"], "vasonum", keep=["drug"]
    )
    return hourly.hourly_starts(episodes, "vasonum", by=["drug"])


HOURLY_DRUG_STARTS_BY_DRUG_SQL = """
SELECT d.drug, s.subject_id, s.hadm_id, d.icustay_id,
       date_trunc('hour', d.starttime) AS windowstart,
       date_trunc('hour', d.starttime) + INTERVAL 1 HOUR AS windowend,
       CAST(count(d.vasonum) AS BIGINT) AS intervention_count
FROM drug_durations d JOIN icustays s ON d.icustay_id = s.icustay_id
WHERE d.starttime BETWEEN s.intime AND s.outtime
  AND d.endtime BETWEEN s.intime AND s.outtime
  AND d.drug IS NOT NULL AND d.vasonum IS NOT NULL
  AND s.subject_id IS NOT NULL AND s.hadm_id IS NOT NULL
GROUP BY ALL
"""


def imputed_hourly_lab_measurements(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Hourly sum, mean and count of cleaned stay lab results per item and unit."""
    t = as_tables(spark, tables_dir)
    labs = extract.stay_lab_events(t["labevents"], t["icustays"])
    return hourly.hourly_measurements(impute_outliers(labs, per_item_rules(t)))


IMPUTED_HOURLY_LAB_MEASUREMENTS_SQL = bucket_sql(IMPUTED_LAB_EVENTS_SQL, "1 hour")
