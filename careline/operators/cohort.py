"""Static stay records and study-cohort selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careline.functions.times import whole_hours, whole_years

STATIC_COLUMNS = [
    "subject_id", "hadm_id", "icustay_id", "dob", "gender", "admittime", "dischtime",
    "intime", "outtime", "admission_type", "insurance", "first_careunit", "age",
    "age_adjusted", "icudur", "visit",
]

# Cohort defaults: adults (age at admission at least 15) on their first ICU stay,
# which lasts from 12 to 240 hours inclusive.
MIN_AGE = 15
VISIT = 1
MIN_ICU_HOURS = 12
MAX_ICU_HOURS = 240

# Ages above this are capped in age_adjusted; ages of very old patients are masked
# in the source (date of birth about 300 years before admission).
AGE_CAP = 90.0


def admission_summary(admissions: DataFrame) -> DataFrame:
    """Admission date, hospital length in whole hours and visit number of every admission.

    ``icudur`` is the hospital stay (discharge minus admission, truncated toward
    zero, negative when discharge precedes admission).  ``visit_id`` is the dense
    rank of ``admittime`` among the subject's admissions; equal times share a rank.
    """
    by_subject = Window.partitionBy("subject_id").orderBy("admittime")
    return admissions.select(
        "row_id", "subject_id", "hadm_id", "ethnicity", "diagnosis",
        F.to_date("admittime").alias("admittime"),
        whole_hours(F.col("admittime"), F.col("dischtime")).alias("icudur"),
        F.dense_rank().over(by_subject).cast("long").alias("visit_id"),
    )


def patient_static(icustays: DataFrame, admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """One static record per ICU stay with its admission and patient.

    Inner joins stays to admissions on ``hadm_id`` and to patients on
    ``subject_id``.  ``age`` is whole years from birth to admission (masked ages
    near 300 are kept); ``age_adjusted`` caps it at 90; ``icudur`` is whole ICU
    hours (null for an open stay); ``visit`` is the dense rank of ``intime`` among
    all stays of the subject, computed before any cohort filter.
    """
    by_subject = Window.partitionBy("subject_id").orderBy("intime")
    stays = icustays.select(
        "subject_id", "hadm_id", "icustay_id", "intime", "outtime", "first_careunit",
        F.dense_rank().over(by_subject).cast("long").alias("visit"),
    )
    adm = admissions.select("hadm_id", "admittime", "dischtime", "admission_type", "insurance")
    pat = patients.select("subject_id", "dob", "gender")
    # Patients join first: the ranked stays are already partitioned by subject,
    # so only the patients move for that join.
    joined = stays.join(pat, "subject_id", "inner").join(adm, "hadm_id", "inner")
    age = whole_years(F.col("dob"), F.col("admittime")).cast("double")
    return joined.select(
        "subject_id", "hadm_id", "icustay_id", "dob", "gender", "admittime", "dischtime",
        "intime", "outtime", "admission_type", "insurance", "first_careunit",
        age.alias("age"),
        F.least(age, F.lit(AGE_CAP)).alias("age_adjusted"),
        whole_hours(F.col("intime"), F.col("outtime")).alias("icudur"),
        "visit",
    )


def cohort(static: DataFrame, min_age: int = MIN_AGE, visit: int = VISIT,
           min_icu_hours: int = MIN_ICU_HOURS, max_icu_hours: int = MAX_ICU_HOURS) -> DataFrame:
    """Static rows of the study cohort: ICU hours in range, the n-th visit, old enough.

    ``visit`` was ranked over all stays, so a first stay that is too short or too
    long excludes the patient instead of promoting the second stay.
    """
    return static.where(
        F.col("icudur").between(min_icu_hours, max_icu_hours)
        & (F.col("visit") == visit)
        & (F.col("age") >= min_age)
    )


def admission_cohort(static: DataFrame, summary: DataFrame, min_age: int = MIN_AGE,
                     visit: int = VISIT, min_hours: int = MIN_ICU_HOURS,
                     max_hours: int = MAX_ICU_HOURS) -> DataFrame:
    """Static rows of adults whose admission is their first and lasts min..max hospital hours."""
    admissions = summary.where(
        F.col("icudur").between(min_hours, max_hours) & (F.col("visit_id") == visit)
    ).select("hadm_id")
    return static.where(F.col("age") >= min_age).join(admissions, "hadm_id", "left_semi").select(
        *STATIC_COLUMNS
    )


def stays_per_subject(codes: DataFrame) -> DataFrame:
    """Number of stays with coded diagnoses per patient."""
    return codes.groupBy("subject_id").agg(F.count("*").alias("stays"))


def restrict_to_stays(df: DataFrame, stays: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``icustay_id`` is among ``stays`` (a semi-join; columns unchanged)."""
    return df.join(stays.select("icustay_id"), "icustay_id", "left_semi").select(*df.columns)
