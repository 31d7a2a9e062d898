"""Declared schemas of the raw intensive-care tables and of the derived tables.

Raw tables are read with these schemas instead of inferred ones, so a changed or
missing column is caught when a job starts rather than surfacing as silent nulls
downstream.  Timestamps are ``timestamp_ntz``: clinical times carry no zone, and
clock-hour buckets must not move with the session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_DATE = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PATIENTS = _schema(
    ("subject_id", _L), ("gender", _S), ("dob", _TS), ("dod", _TS), ("expire_flag", _I)
)

ADMISSIONS = _schema(
    ("row_id", _L), ("subject_id", _L), ("hadm_id", _L), ("admittime", _TS),
    ("dischtime", _TS), ("deathtime", _TS), ("admission_type", _S), ("insurance", _S),
    ("ethnicity", _S), ("diagnosis", _S), ("hospital_expire_flag", _I),
)

ICUSTAYS = _schema(
    ("row_id", _L), ("subject_id", _L), ("hadm_id", _L), ("icustay_id", _L),
    ("dbsource", _S), ("first_careunit", _S), ("last_careunit", _S),
    ("intime", _TS), ("outtime", _TS),
)

CHARTEVENTS = _schema(
    ("row_id", _L), ("subject_id", _L), ("hadm_id", _L), ("icustay_id", _L),
    ("itemid", _L), ("charttime", _TS), ("storetime", _TS), ("value", _S),
    ("valuenum", _D), ("valueuom", _S), ("error", _I),
)

LABEVENTS = _schema(
    ("row_id", _L), ("subject_id", _L), ("hadm_id", _L), ("itemid", _L),
    ("charttime", _TS), ("value", _S), ("valuenum", _D), ("valueuom", _S), ("flag", _S),
)

NOTEEVENTS = _schema(
    ("row_id", _L), ("subject_id", _L), ("hadm_id", _L), ("chartdate", _DATE),
    ("charttime", _TS), ("storetime", _TS), ("category", _S), ("description", _S),
    ("cgid", _L), ("iserror", _I), ("text", _S),
)

DIAGNOSES_ICD = _schema(
    ("row_id", _L), ("subject_id", _L), ("hadm_id", _L), ("seq_num", _I), ("icd9_code", _S)
)

DRUG_DURATIONS = _schema(
    ("icustay_id", _L), ("drug", _S), ("vasonum", _L), ("starttime", _TS), ("endtime", _TS)
)

VENTILATION_DURATIONS = _schema(
    ("icustay_id", _L), ("ventnum", _L), ("starttime", _TS), ("endtime", _TS)
)

D_ITEMS = _schema(
    ("itemid", _L), ("label", _S), ("dbsource", _S), ("linksto", _S),
    ("category", _S), ("unitname", _S),
)

VARIABLE_RANGES = _schema(
    ("level2", _S), ("outlier_low", _D), ("valid_low", _D), ("impute", _D),
    ("valid_high", _D), ("outlier_high", _D),
)

CCS_DX = _schema(("icd9_code", _S), ("ccs_matched_id", _L), ("ccs_group", _S))

RAW_TABLES: dict[str, T.StructType] = {
    "patients": PATIENTS,
    "admissions": ADMISSIONS,
    "icustays": ICUSTAYS,
    "chartevents": CHARTEVENTS,
    "labevents": LABEVENTS,
    "noteevents": NOTEEVENTS,
    "diagnoses_icd": DIAGNOSES_ICD,
    "drug_durations": DRUG_DURATIONS,
    "ventilation_durations": VENTILATION_DURATIONS,
    "d_items": D_ITEMS,
    "variable_ranges": VARIABLE_RANGES,
    "ccs_dx": CCS_DX,
}

# Derived tables.

STAY_EVENTS = _schema(
    ("subject_id", _L), ("hadm_id", _L), ("icustay_id", _L), ("charttime", _TS),
    ("itemid", _L), ("value", _D), ("valueuom", _S),
)

PATIENT_STATIC = _schema(
    ("subject_id", _L), ("hadm_id", _L), ("icustay_id", _L), ("dob", _TS), ("gender", _S),
    ("admittime", _TS), ("dischtime", _TS), ("intime", _TS), ("outtime", _TS),
    ("admission_type", _S), ("insurance", _S), ("first_careunit", _S), ("age", _D),
    ("age_adjusted", _D), ("icudur", _L), ("visit", _L),
)

BUCKET_AGGREGATES = _schema(
    ("subject_id", _L), ("hadm_id", _L), ("icustay_id", _L), ("itemid", _L),
    ("valueuom", _S), ("charttime_start", _TS), ("charttime_end", _TS),
    ("value_sum", _D), ("value_avg", _D), ("value_count", _L),
)

HOURLY_STARTS = _schema(
    ("subject_id", _L), ("hadm_id", _L), ("icustay_id", _L), ("windowstart", _TS),
    ("windowend", _TS), ("intervention_count", _L),
)

ITEMS = _schema(("itemid", _L), ("label", _S))

VASOPRESSOR_EPISODES = _schema(
    ("subject_id", _L), ("hadm_id", _L), ("icustay_id", _L), ("vasonum", _L), ("starttime", _TS), ("endtime", _TS)
)
