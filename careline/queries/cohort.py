"""Static stay table, admission summary and study-cohort queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careline.operators import cohort as ops
from careline.operators import describe, extract, hourly, outcomes, reports
from careline.queries.sql_parts import (
    COHORT_CTE,
    PATIENT_STATIC_CTE,
    STAY_CHART_EVENTS_CTE,
    bucket_sql,
    hourly_starts_sql,
    imputed_sql,
)
from careline.queries.extraction import (
    DIAGNOSIS_CODES_CTE,
    EPISODES_VASOPRESSOR_SQL,
    EPISODES_VENTILATION_SQL,
    STAY_LAB_EVENTS_SQL as STAY_LABS_SQL,
    STAY_NOTES_CTE,
)
from careline.operators.cleaning import impute_outliers, item_ranges, range_rules
from careline.sources.tables import Tables, as_tables


def _static(t: Tables) -> DataFrame:
    return ops.patient_static(t["icustays"], t["admissions"], t["patients"])


def admission_summary(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Admission date, hospital length in hours and visit number of every admission."""
    return ops.admission_summary(as_tables(spark, tables_dir)["admissions"])


ADMISSION_SUMMARY_CTE = """
SELECT row_id, subject_id, hadm_id, ethnicity, diagnosis, CAST(admittime AS DATE) AS admittime,
       CAST(date_sub('hour', admittime, dischtime) AS BIGINT) AS icudur,
       CAST(dense_rank() OVER (PARTITION BY subject_id ORDER BY admittime) AS BIGINT) AS visit_id
FROM admissions
"""
ADMISSION_SUMMARY_SQL = ADMISSION_SUMMARY_CTE


def patient_static(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """One static record per ICU stay: demographics, times, age, ICU hours and visit number."""
    return _static(as_tables(spark, tables_dir))


PATIENT_STATIC_SQL = PATIENT_STATIC_CTE


def cohort(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Adults' first ICU stay lasting 12 to 240 hours."""
    return ops.cohort(_static(as_tables(spark, tables_dir)))


COHORT_SQL = COHORT_CTE


def admission_cohort(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Static rows of adults whose admission is their first and lasts 12 to 240 hospital hours."""
    t = as_tables(spark, tables_dir)
    return ops.admission_cohort(_static(t), ops.admission_summary(t["admissions"]))


ADMISSION_COHORT_SQL = f"""
SELECT * FROM ({PATIENT_STATIC_CTE}) p
WHERE p.age >= 15 AND p.hadm_id IN (
  SELECT hadm_id FROM ({ADMISSION_SUMMARY_CTE}) WHERE icudur BETWEEN 12 AND 240 AND visit_id = 1)
"""


def stays_per_subject(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Number of ICU stays with coded diagnoses per patient."""
    t = as_tables(spark, tables_dir)
    codes = extract.diagnosis_codes(t["diagnoses_icd"], t["icustays"], t["ccs_dx"])
    return ops.stays_per_subject(codes)


STAYS_PER_SUBJECT_SQL = f"""
SELECT subject_id, CAST(count(*) AS BIGINT) AS stays FROM ({DIAGNOSIS_CODES_CTE}) GROUP BY subject_id
"""

# ---------------------------------------------------------------- cohort-restricted outputs


def _cohort_stays(t: Tables) -> DataFrame:
    return ops.cohort(_static(t)).select("icustay_id")


def cohort_hourly_measurements(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Hourly cleaned measurement aggregates of the study cohort's stays."""
    t = as_tables(spark, tables_dir)
    # Restrict events before cleaning and aggregation: the semi-join on the small
    # cohort prunes chart rows ahead of the heavier steps.
    events = ops.restrict_to_stays(
        extract.stay_chart_events(t["chartevents"], t["icustays"]), _cohort_stays(t)
    )
    ranges = item_ranges(t["d_items"], range_rules(t["variable_ranges"]))
    return hourly.hourly_measurements(impute_outliers(events, ranges))


COHORT_HOURLY_MEASUREMENTS_SQL = f"""
SELECT * FROM ({bucket_sql(imputed_sql(STAY_CHART_EVENTS_CTE))})
WHERE icustay_id IN (SELECT icustay_id FROM ({COHORT_CTE}))
"""


def cohort_drug_starts(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Hourly vasopressor start counts of the study cohort's stays."""
    t = as_tables(spark, tables_dir)
    episodes = ops.restrict_to_stays(
        extract.drug_episodes(t["drug_durations"], t["icustays"], "vasopressor"), _cohort_stays(t)
    )
    return hourly.hourly_starts(episodes, "vasonum")


COHORT_DRUG_STARTS_SQL = f"""
SELECT * FROM ({hourly_starts_sql(EPISODES_VASOPRESSOR_SQL, 'vasonum')})
WHERE icustay_id IN (SELECT icustay_id FROM ({COHORT_CTE}))
"""


def cohort_diagnosis_codes(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Ordered diagnosis codes of the study cohort's stays."""
    t = as_tables(spark, tables_dir)
    codes = extract.diagnosis_codes(t["diagnoses_icd"], t["icustays"], t["ccs_dx"])
    return ops.restrict_to_stays(codes, _cohort_stays(t))


COHORT_DIAGNOSIS_CODES_SQL = f"""
SELECT * FROM ({DIAGNOSIS_CODES_CTE})
WHERE icustay_id IN (SELECT icustay_id FROM ({COHORT_CTE}))
"""


def cohort_notes(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Notes attached to the study cohort's stays."""
    t = as_tables(spark, tables_dir)
    notes = extract.stay_notes(t["noteevents"], t["icustays"])
    return ops.restrict_to_stays(notes, _cohort_stays(t))


COHORT_NOTES_SQL = f"""
SELECT * FROM ({STAY_NOTES_CTE})
WHERE icustay_id IN (SELECT icustay_id FROM ({COHORT_CTE}))
"""


def cohort_hourly_lab_measurements(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Hourly lab aggregates of the study cohort's stays."""
    t = as_tables(spark, tables_dir)
    labs = ops.restrict_to_stays(extract.stay_lab_events(t["labevents"], t["icustays"]),
                                 _cohort_stays(t))
    return hourly.hourly_measurements(labs)


COHORT_HOURLY_LAB_MEASUREMENTS_SQL = f"""
SELECT * FROM ({bucket_sql(STAY_LABS_SQL)})
WHERE icustay_id IN (SELECT icustay_id FROM ({COHORT_CTE}))
"""


def cohort_ventilation_starts(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Hourly ventilation start counts of the study cohort's stays."""
    t = as_tables(spark, tables_dir)
    episodes = ops.restrict_to_stays(
        extract.ventilation_episodes(t["ventilation_durations"], t["icustays"]), _cohort_stays(t))
    return hourly.hourly_starts(episodes, "ventnum")


COHORT_VENTILATION_STARTS_SQL = f"""
SELECT * FROM ({hourly_starts_sql(EPISODES_VENTILATION_SQL, 'ventnum')})
WHERE icustay_id IN (SELECT icustay_id FROM ({COHORT_CTE}))
"""


def cohort_daily_measurements(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Daily cleaned measurement aggregates of the study cohort's stays."""
    t = as_tables(spark, tables_dir)
    events = ops.restrict_to_stays(
        extract.stay_chart_events(t["chartevents"], t["icustays"]), _cohort_stays(t))
    ranges = item_ranges(t["d_items"], range_rules(t["variable_ranges"]))
    return hourly.daily_measurements(impute_outliers(events, ranges))


COHORT_DAILY_MEASUREMENTS_SQL = f"""
SELECT * FROM ({bucket_sql(imputed_sql(STAY_CHART_EVENTS_CTE), '1 day')})
WHERE icustay_id IN (SELECT icustay_id FROM ({COHORT_CTE}))
"""


def cohort_outcomes(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Death in the ICU, death in hospital and readmission within 30 days of each cohort stay."""
    t = as_tables(spark, tables_dir)
    return outcomes.stay_outcomes(ops.cohort(_static(t)), t["admissions"])


COHORT_OUTCOMES_SQL = f"""
SELECT c.subject_id, c.hadm_id, c.icustay_id,
       coalesce(a.deathtime BETWEEN c.intime AND c.outtime, false) AS died_in_icu,
       coalesce(a.hospital_expire_flag = 1, false) AS died_in_hospital,
       EXISTS (SELECT 1 FROM admissions o WHERE o.subject_id = c.subject_id AND o.hadm_id <> c.hadm_id
               AND o.admittime BETWEEN c.dischtime AND c.dischtime + INTERVAL 720 HOUR) AS readmitted_30d
FROM ({COHORT_CTE}) c JOIN admissions a ON a.hadm_id = c.hadm_id
"""


def cohort_attrition(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Stays and patients that remain after each criterion of the study cohort."""
    return outcomes.attrition(_static(as_tables(spark, tables_dir)))


COHORT_ATTRITION_SQL = f"""
WITH stays AS ({PATIENT_STATIC_CTE}),
steps(step, criterion) AS (VALUES (1, 'all ICU stays'), (2, 'age at least 15'), (3, 'ICU visit number 1'),
                                  (4, 'ICU stay of 12 to 240 hours')),
counted AS (
  SELECT step, criterion, count(icustay_id) AS stays, count(DISTINCT subject_id) AS patients
  FROM steps LEFT JOIN stays ON (step < 2 OR age >= 15) AND (step < 3 OR visit = 1)
       AND (step < 4 OR icudur BETWEEN 12 AND 240)
  GROUP BY step, criterion)
SELECT step, criterion, stays, patients, coalesce(lag(stays) OVER (ORDER BY step) - stays, 0) AS excluded FROM counted
"""


def cohort_stay_event_counts(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Per cohort stay, how many chart events, lab results and notes attach to it."""
    t = as_tables(spark, tables_dir)
    study = ops.cohort(_static(t))
    # Reading only the cohort's stays keeps all other events out of the counts' shuffles.
    stays = ops.restrict_to_stays(t["icustays"], study)
    return reports.stay_event_counts(
        study, extract.chart_rows_in_stays(t["chartevents"], stays), extract.stay_lab_events(t["labevents"], stays),
        extract.stay_notes(t["noteevents"], stays)).select(*hourly.STAY_KEYS, "chart_rows", "lab_rows", "note_rows")


COHORT_STAY_EVENT_COUNTS_SQL = f"""
SELECT c.subject_id, c.hadm_id, c.icustay_id,
       (SELECT count(*) FROM ({STAY_CHART_EVENTS_CTE}) e WHERE e.icustay_id = c.icustay_id) AS chart_rows,
       (SELECT count(*) FROM ({STAY_LABS_SQL}) e WHERE e.icustay_id = c.icustay_id) AS lab_rows,
       (SELECT count(*) FROM ({STAY_NOTES_CTE}) e WHERE e.icustay_id = c.icustay_id) AS note_rows
FROM ({COHORT_CTE}) c
"""


def cohort_characteristics(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """The cohort's baseline table: size, deaths, age and ICU time of each patient group."""
    t = as_tables(spark, tables_dir)
    return describe.characteristics(
        ops.cohort(_static(t)), t["admissions"], extract.drug_episodes(t["drug_durations"], t["icustays"], "vasopressor"),
        extract.ventilation_episodes(t["ventilation_durations"], t["icustays"]))


COHORT_CHARACTERISTICS_SQL = f"""
WITH stays AS (
  SELECT c.*, a.ethnicity, a.hospital_expire_flag,
         CASE WHEN icustay_id IN (SELECT icustay_id FROM ({EPISODES_VASOPRESSOR_SQL})) THEN 'YES' ELSE 'NO' END AS vasopressor,
         CASE WHEN icustay_id IN (SELECT icustay_id FROM ({EPISODES_VENTILATION_SQL})) THEN 'YES' ELSE 'NO' END AS ventilation
  FROM ({COHORT_CTE}) c JOIN admissions a ON a.hadm_id = c.hadm_id),
grouped AS (
  SELECT *, unnest(['all', 'gender', 'admission_type', 'insurance', 'first_careunit', 'ethnicity', 'vasopressor', 'ventilation'])
              AS characteristic,
         upper(trim(unnest(['ALL', gender, admission_type, insurance, first_careunit, ethnicity, vasopressor, ventilation]))) AS level
  FROM stays)
SELECT characteristic, level, count(*) AS stays, count(*) FILTER (WHERE hospital_expire_flag = 1) AS deaths,
       median(age_adjusted) AS age_median, median(CAST(icudur AS DOUBLE)) AS icudur_median
FROM grouped GROUP BY ALL
"""

# Hours of a stay after which notes are too late to predict from.
NOTE_HOURS = 24


def cohort_note_terms(spark: SparkSession, tables_dir: str | Tables, first_hours: int = NOTE_HOURS) -> DataFrame:
    """Weighted words of the notes known by the end of each cohort stay's first day."""
    t = as_tables(spark, tables_dir)
    stays = ops.restrict_to_stays(t["icustays"], _cohort_stays(t))
    return describe.note_terms(extract.stay_notes(t["noteevents"], stays, first_hours))


COHORT_NOTE_TERMS_SQL = f"""
WITH words AS (
  SELECT n.icustay_id, lower(unnest(regexp_extract_all(n.text, '\\p{{L}}+'))) AS term
  FROM ({STAY_NOTES_CTE}) n JOIN ({COHORT_CTE}) c ON c.icustay_id = n.icustay_id
  WHERE n.charttime IS NULL OR n.charttime <= c.intime + INTERVAL {NOTE_HOURS} HOUR),
counts AS (SELECT icustay_id, term, count(*) AS occurrences FROM words GROUP BY ALL)
SELECT icustay_id, term, occurrences, count(*) OVER (PARTITION BY term) AS stays,
       occurrences * ln((SELECT count(DISTINCT icustay_id) FROM counts) / count(*) OVER (PARTITION BY term)) AS weight
FROM counts
"""
