"""Extraction queries: raw tables to stay-scoped events, notes, codes and episodes.

Every function takes a SparkSession and the folder holding the raw tables and
returns a lazy DataFrame.  The ``*_SQL`` constants state the same results in
DuckDB SQL over the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careline.operators import extract
from careline.queries.sql_parts import (
    STAY_CHART_EVENTS_CTE,
    STAY_LAB_EVENTS_CTE,
    converted_unit_sql,
    converted_value_sql,
    episodes_sql,
)
from careline.sources.tables import Tables, as_tables

# ---------------------------------------------------------------- dictionary


def item_dictionary(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Item id to label and metadata, exactly as stored."""
    return extract.item_dictionary(as_tables(spark, tables_dir)["d_items"])


ITEM_DICTIONARY_SQL = "SELECT itemid, label, dbsource, linksto, category, unitname FROM d_items"

# ---------------------------------------------------------------- unit conversion


def normalize_chart_units(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Every chart row (no stay filter) with its value in metric units."""
    ce = as_tables(spark, tables_dir)["chartevents"]
    return extract.normalize_units(ce).select("row_id", "itemid", "charttime", "value", "valueuom")


def normalize_lab_units(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Every lab row (no stay filter) with its value in metric units."""
    le = as_tables(spark, tables_dir)["labevents"]
    return extract.normalize_units(le).select("row_id", "itemid", "charttime", "value", "valueuom")


NORMALIZE_CHART_UNITS_SQL = f"""
SELECT row_id, itemid, charttime, {converted_value_sql()} AS value, {converted_unit_sql()} AS valueuom
FROM chartevents
"""

NORMALIZE_LAB_UNITS_SQL = f"""
SELECT row_id, itemid, charttime, {converted_value_sql()} AS value, {converted_unit_sql()} AS valueuom
FROM labevents
"""

# ---------------------------------------------------------------- stay events


def stay_chart_events(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Valid chart measurements inside their ICU stay, in metric units."""
    t = as_tables(spark, tables_dir)
    return extract.stay_chart_events(t["chartevents"], t["icustays"])


STAY_CHART_EVENTS_SQL = STAY_CHART_EVENTS_CTE


def stay_lab_events(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Positive lab results from six hours before each stay to its end, metric, without repeats."""
    t = as_tables(spark, tables_dir)
    return extract.stay_lab_events(t["labevents"], t["icustays"])


STAY_LAB_EVENTS_SQL = f"""
SELECT subject_id, hadm_id, icustay_id, charttime, itemid, value, valueuom
FROM ({STAY_LAB_EVENTS_CTE})
"""


def stay_chart_events_labeled(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Stay chart events with the item's label and category (null when the item is unknown)."""
    t = as_tables(spark, tables_dir)
    events = extract.stay_chart_events(t["chartevents"], t["icustays"])
    items = t["d_items"].select("itemid", "label", "category")
    return events.join(items, "itemid", "left").select(*extract.EVENT_COLUMNS, "label", "category")


STAY_CHART_EVENTS_LABELED_SQL = f"""
SELECT e.*, d.label, d.category
FROM ({STAY_CHART_EVENTS_CTE}) e LEFT JOIN d_items d ON e.itemid = d.itemid
"""

# ---------------------------------------------------------------- notes


def stay_notes(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Free-text notes attached to the ICU stays of their admission."""
    t = as_tables(spark, tables_dir)
    return extract.stay_notes(t["noteevents"], t["icustays"])


STAY_NOTES_CTE = """
SELECT n.subject_id, n.hadm_id, s.icustay_id, n.chartdate, n.charttime, n.category,
       n.description, n.text
FROM noteevents n JOIN icustays s ON n.hadm_id = s.hadm_id
WHERE n.iserror IS NULL
  AND (CAST(n.chartdate AS TIMESTAMP) <= s.intime OR n.charttime <= s.outtime)
"""
STAY_NOTES_SQL = STAY_NOTES_CTE


def notes_per_stay(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Number of attached notes per ICU stay and note category (category text as stored)."""
    notes = stay_notes(spark, tables_dir)
    return notes.groupBy("icustay_id", "category").agg(F.count(F.lit(1)).alias("notes"))


NOTES_PER_STAY_SQL = f"""
SELECT icustay_id, category, CAST(count(*) AS BIGINT) AS notes
FROM ({STAY_NOTES_CTE}) GROUP BY ALL
"""

# ---------------------------------------------------------------- diagnoses


def diagnosis_codes(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Ordered diagnosis codes of each ICU stay, by coding priority."""
    t = as_tables(spark, tables_dir)
    return extract.diagnosis_codes(t["diagnoses_icd"], t["icustays"], t["ccs_dx"])


DIAGNOSIS_CODES_CTE = """
SELECT s.icustay_id, d.subject_id, d.hadm_id,
       list(d.icd9_code ORDER BY d.seq_num ASC, d.icd9_code ASC NULLS FIRST) AS icd9_codes
FROM diagnoses_icd d
LEFT JOIN ccs_dx c ON c.icd9_code = d.icd9_code
JOIN icustays s ON s.hadm_id = d.hadm_id AND s.subject_id = d.subject_id
WHERE d.seq_num IS NOT NULL
GROUP BY s.icustay_id, d.subject_id, d.hadm_id
"""
DIAGNOSIS_CODES_SQL = DIAGNOSIS_CODES_CTE

# ---------------------------------------------------------------- treatment episodes


def _drug_episodes(drug: str):
    def query(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
        t = as_tables(spark, tables_dir)
        return extract.drug_episodes(t["drug_durations"], t["icustays"], drug)

    query.__name__ = f"episodes_{drug}"
    query.__doc__ = f"{drug.capitalize()} treatment episodes lying wholly inside an ICU stay."
    return query


episodes_adenosine = _drug_episodes("adenosine")
episodes_dobutamine = _drug_episodes("dobutamine")
episodes_dopamine = _drug_episodes("dopamine")
episodes_epinephrine = _drug_episodes("epinephrine")
episodes_milrinone = _drug_episodes("milrinone")
episodes_norepinephrine = _drug_episodes("norepinephrine")
episodes_phenylephrine = _drug_episodes("phenylephrine")
episodes_vasopressin = _drug_episodes("vasopressin")
episodes_vasopressor = _drug_episodes("vasopressor")


def episodes_ventilation(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Mechanical ventilation episodes lying wholly inside an ICU stay."""
    t = as_tables(spark, tables_dir)
    return extract.ventilation_episodes(t["ventilation_durations"], t["icustays"])


def drug_episodes_sql(drug: str) -> str:
    """SQL statement of the contained episodes of one drug series."""
    return episodes_sql("drug_durations", "vasonum", f"d.drug = '{drug}'")


EPISODES_VENTILATION_SQL = episodes_sql("ventilation_durations", "ventnum")


EPISODES_ADENOSINE_SQL = drug_episodes_sql("adenosine")
EPISODES_DOBUTAMINE_SQL = drug_episodes_sql("dobutamine")
EPISODES_DOPAMINE_SQL = drug_episodes_sql("dopamine")
EPISODES_EPINEPHRINE_SQL = drug_episodes_sql("epinephrine")
EPISODES_MILRINONE_SQL = drug_episodes_sql("milrinone")
EPISODES_NOREPINEPHRINE_SQL = drug_episodes_sql("norepinephrine")
EPISODES_PHENYLEPHRINE_SQL = drug_episodes_sql("phenylephrine")
EPISODES_VASOPRESSIN_SQL = drug_episodes_sql("vasopressin")
EPISODES_VASOPRESSOR_SQL = drug_episodes_sql("vasopressor")


def stay_lab_events_labeled(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Stay lab events with the item's label and category (null when the item is unknown)."""
    t = as_tables(spark, tables_dir)
    events = extract.stay_lab_events(t["labevents"], t["icustays"])
    items = t["d_items"].select("itemid", "label", "category")
    return events.join(items, "itemid", "left").select(*extract.EVENT_COLUMNS, "label", "category")


STAY_LAB_EVENTS_LABELED_SQL = f"""
SELECT e.*, d.label, d.category
FROM ({STAY_LAB_EVENTS_SQL}) e LEFT JOIN d_items d ON e.itemid = d.itemid
"""


def stay_diagnosis_groups(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Diagnosis groups of each ICU stay, with the number of codes in each and their best priority."""
    t = as_tables(spark, tables_dir)
    return extract.stay_diagnosis_groups(t["diagnoses_icd"], t["icustays"], t["ccs_dx"])


STAY_DIAGNOSIS_GROUPS_SQL = """
SELECT s.icustay_id, c.ccs_matched_id, c.ccs_group, count(DISTINCT d.icd9_code) AS codes, min(d.seq_num) AS first_seq_num
FROM diagnoses_icd d
JOIN icustays s ON s.hadm_id = d.hadm_id AND s.subject_id = d.subject_id
JOIN ccs_dx c ON c.icd9_code = d.icd9_code
WHERE d.seq_num IS NOT NULL
GROUP BY ALL
"""
