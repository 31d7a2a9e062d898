"""Batch jobs: raw tables to stored derived tables.

Each job reads its inputs with declared schemas (failing on a missing required
column), stores every intermediate it promises under ``out_dir``, and builds
later steps from the stored copy, which cuts the lineage and keeps a lost
executor from forcing a recomputation from the raw tables.  Stored tables are
written with ``mode="overwrite"`` by default, so rerunning a stopped job leaves
one complete copy of each table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careline import schemas
from careline.operators import cleaning, cohort, extract, hourly, outcomes, panel, treatment
from careline.sources.files import export_csv, store_table
from careline.sources.rules import read_range_rules
from careline.sources.stored import StoredTable
from careline.sources.tables import Tables

# Columns each raw table must carry for the jobs below; others may be absent.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "chartevents": ["subject_id", "icustay_id", "itemid", "charttime", "value", "valuenum",
                    "valueuom", "error"],
    "labevents": ["hadm_id", "itemid", "charttime", "value", "valuenum", "valueuom"],
    "icustays": ["subject_id", "hadm_id", "icustay_id", "first_careunit", "intime", "outtime"],
    "admissions": ["row_id", "subject_id", "hadm_id", "admittime", "dischtime", "admission_type",
                   "insurance", "ethnicity", "diagnosis", "hospital_expire_flag"],
    "patients": ["subject_id", "dob", "gender"],
    "noteevents": ["subject_id", "hadm_id", "chartdate", "charttime", "category", "description",
                   "iserror", "text"],
    "diagnoses_icd": ["subject_id", "hadm_id", "seq_num", "icd9_code"],
    "drug_durations": ["icustay_id", "drug", "vasonum", "starttime", "endtime"],
    "ventilation_durations": ["icustay_id", "ventnum", "starttime", "endtime"],
    "d_items": ["itemid", "label", "dbsource", "linksto", "category", "unitname"],
    "variable_ranges": ["level2", "valid_low", "impute", "valid_high"],
    "ccs_dx": ["icd9_code"],
}


# Independent writes a job submits at once; Spark runs their stages side by side
# in free task slots.
CONCURRENT_WRITES = 4


def run_together(steps: dict[str, Callable[[], DataFrame]],
                 workers: int = CONCURRENT_WRITES) -> dict[str, DataFrame]:
    """Run independent store steps as concurrent Spark jobs; return each step's result.

    Each step is one action (a table write).  Submitting them from separate
    threads lets small or single-task stages of one step overlap with another's
    instead of leaving the cluster idle.  The first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(steps)))) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        return {name: future.result() for name, future in futures.items()}


def job_tables(spark: SparkSession, tables: str | Tables, fmt: str = "parquet") -> Tables:
    """The raw tables, bound to their declared schemas with the jobs' required columns.

    ``tables`` is a folder of ``<name>.parquet`` tables, or a :class:`Tables`
    describing another layout or format (its settings are kept).
    """
    if isinstance(tables, Tables):
        return Tables(spark, tables.tables_dir, tables.fmt, REQUIRED_COLUMNS, tables.pattern,
                      **tables.options)
    return Tables(spark, tables, fmt, REQUIRED_COLUMNS)


def _rules(t: Tables, rules_path: str | None = None) -> DataFrame:
    """Per-item rules from the rule table of ``t`` or from a rule file (CSV or Parquet)."""
    rules = read_range_rules(t.spark, rules_path) if rules_path else t["variable_ranges"]
    cleaning.assert_unique_rules(rules)
    return cleaning.item_ranges(t["d_items"], cleaning.range_rules(rules))


def chart_hourly_job(spark: SparkSession, tables_dir: str | Tables, out_dir: str,
                     mode: str = "overwrite", rules_path: str | None = None) -> DataFrame:
    """Raw chart events to stored stay chart events and a stored hourly table of cleaned values.

    Stores ``stay_chart_events`` and ``hourly_measurements`` under ``out_dir`` and
    returns the stored hourly table.  Rules come from the ``variable_ranges``
    table, or from ``rules_path`` when given.
    """
    t = job_tables(spark, tables_dir)
    ranges = _rules(t, rules_path)
    stay = store_table(extract.stay_chart_events(t["chartevents"], t["icustays"]),
                       f"{out_dir}/stay_chart_events", mode)
    table = hourly.hourly_measurements(cleaning.impute_outliers(stay, ranges))
    return store_table(table, f"{out_dir}/hourly_measurements", mode)


def lab_hourly_job(spark: SparkSession, tables_dir: str | Tables, out_dir: str,
                   mode: str = "overwrite") -> DataFrame:
    """Raw lab results to stored stay lab events and a stored hourly lab table (returned)."""
    t = job_tables(spark, tables_dir)
    labs = store_table(extract.stay_lab_events(t["labevents"], t["icustays"]),
                       f"{out_dir}/stay_lab_events", mode)
    return store_table(hourly.hourly_measurements(labs), f"{out_dir}/hourly_lab_measurements", mode)


def vasopressor_csv_job(spark: SparkSession, tables_dir: str | Tables, out_dir: str,
                        csv_path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Vasopressor episodes to hourly start counts written as a CSV folder (read back and returned).

    The CSV is written first, so an existing folder fails the job before anything
    is stored (unless ``mode="overwrite"``); the contained episodes are then
    stored under ``out_dir``.
    """
    t = job_tables(spark, tables_dir)
    episodes = extract.drug_episodes(t["drug_durations"], t["icustays"], "vasopressor")
    counts = hourly.hourly_starts(episodes, "vasonum")
    result = export_csv(counts, csv_path or f"{out_dir}/hourly_drug_starts_csv",
                        schemas.HOURLY_STARTS, mode)
    store_table(episodes, f"{out_dir}/episodes_vasopressor", "overwrite")
    return result


def cohort_job(spark: SparkSession, tables_dir: str | Tables, out_dir: str,
               min_age: int = cohort.MIN_AGE, visit: int = cohort.VISIT,
               min_icu_hours: int = cohort.MIN_ICU_HOURS, max_icu_hours: int = cohort.MAX_ICU_HOURS,
               mode: str = "overwrite") -> DataFrame:
    """Store the static stay table, then return the study cohort selected from it."""
    t = job_tables(spark, tables_dir)
    static = store_table(cohort.patient_static(t["icustays"], t["admissions"], t["patients"]),
                         f"{out_dir}/patient_static", mode)
    return cohort.cohort(static, min_age, visit, min_icu_hours, max_icu_hours)


def feature_extraction_job(spark: SparkSession, tables_dir: str | Tables, out_dir: str,
                           mode: str = "overwrite", rules_path: str | None = None,
                           min_age: int = cohort.MIN_AGE, visit: int = cohort.VISIT,
                           min_icu_hours: int = cohort.MIN_ICU_HOURS,
                           max_icu_hours: int = cohort.MAX_ICU_HOURS) -> DataFrame:
    """The whole extraction with the cohort restriction on.

    Stores the cohort, stay chart and lab events, cleaned chart events, the
    hourly table and (as CSV) the hourly vasopressor start counts.  Each stored
    table holds all stays; the returned rows are the hourly rows of cohort stays.
    """
    t = job_tables(spark, tables_dir)
    ranges = _rules(t, rules_path)
    static = cohort.patient_static(t["icustays"], t["admissions"], t["patients"])
    episodes = extract.drug_episodes(t["drug_durations"], t["icustays"], "vasopressor")
    # The cohort, the stay events and the CSV export do not depend on each other.
    first = run_together({
        "cohort": lambda: store_table(
            cohort.cohort(static, min_age, visit, min_icu_hours, max_icu_hours),
            f"{out_dir}/cohort", mode),
        "chart": lambda: store_table(extract.stay_chart_events(t["chartevents"], t["icustays"]),
                                     f"{out_dir}/stay_chart_events", mode),
        "labs": lambda: store_table(extract.stay_lab_events(t["labevents"], t["icustays"]),
                                    f"{out_dir}/stay_lab_events", mode),
        "starts": lambda: export_csv(hourly.hourly_starts(episodes, "vasonum"),
                                     f"{out_dir}/hourly_drug_starts_csv", schemas.HOURLY_STARTS,
                                     mode),
    })
    imputed = store_table(cleaning.impute_outliers(first["chart"], ranges),
                          f"{out_dir}/impute_outliers", mode)
    table = store_table(hourly.hourly_measurements(imputed), f"{out_dir}/hourly_measurements", mode)
    return cohort.restrict_to_stays(table, first["cohort"])


# Stored extraction results that the feature job reads, with the columns it needs.
FEATURE_INPUTS: dict[str, T.StructType] = {
    "patients_static": schemas.PATIENT_STATIC,
    "icustay_chartevents": schemas.STAY_EVENTS,
    "icustay_labevents": schemas.STAY_EVENTS,
    "items": schemas.ITEMS,
    "icu_vasopressor_dur": schemas.VASOPRESSOR_EPISODES,
}

# Names under which the extraction results are stored for later jobs.
DERIVED_TABLE_NAMES = {
    "patients_static": "static stay records",
    "codes": "diagnosis codes per stay",
    "admission_summary": "admission date, hospital hours and visit number",
    "items": "item dictionary",
    "icustay_chartevents": "stay chart events",
    "icustay_notes": "notes attached to stays",
    "icustay_labevents": "stay lab events",
    **{f"icu_{drug}_dur": f"{drug} episodes inside stays" for drug in extract.DRUG_SERIES},
    "icu_ventilator_dur": "ventilation episodes inside stays",
}


def derived_tables_build(spark: SparkSession, tables_dir: str | Tables, out_dir: str,
                         mode: str = "overwrite") -> DataFrame:
    """Run all extraction queries over the raw tables and store each result under its name.

    Also stores the static stay table (``patients_static``), which
    :func:`features_from_derived_tables` reads.

    Returns one row per stored table: ``table``, what it ``holds``, ``path`` and
    ``rows`` counted from the stored files.
    """
    t = job_tables(spark, tables_dir)
    outputs: dict[str, DataFrame] = {
        "patients_static": cohort.patient_static(t["icustays"], t["admissions"], t["patients"]),
        "codes": extract.diagnosis_codes(t["diagnoses_icd"], t["icustays"], t["ccs_dx"]),
        "admission_summary": cohort.admission_summary(t["admissions"]),
        "items": extract.item_dictionary(t["d_items"]),
        "icustay_chartevents": extract.stay_chart_events(t["chartevents"], t["icustays"]),
        "icustay_notes": extract.stay_notes(t["noteevents"], t["icustays"]),
        "icustay_labevents": extract.stay_lab_events(t["labevents"], t["icustays"]),
    }
    for drug in extract.DRUG_SERIES:
        outputs[f"icu_{drug}_dur"] = extract.drug_episodes(t["drug_durations"], t["icustays"], drug)
    outputs["icu_ventilator_dur"] = extract.ventilation_episodes(
        t["ventilation_durations"], t["icustays"])
    stored = run_together({
        name: (lambda df=df, name=name: store_table(df, f"{out_dir}/{name}", mode))
        for name, df in outputs.items()
    })
    counts = [
        table.groupBy().count().select(
            F.lit(name).alias("table"), F.lit(DERIVED_TABLE_NAMES[name]).alias("holds"),
            F.lit(f"{out_dir}/{name}").alias("path"), F.col("count").alias("rows"))
        for name, table in stored.items()
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def features_from_derived_tables(spark: SparkSession, derived: str | Mapping[str, StoredTable], out_dir: str,
                                 rules: str | DataFrame, csv_mode: str = "errorifexists",
                                 restrict_to_cohort: bool = False,
                                 min_age: int = cohort.MIN_AGE, visit: int = cohort.VISIT,
                                 min_icu_hours: int = cohort.MIN_ICU_HOURS,
                                 max_icu_hours: int = cohort.MAX_ICU_HOURS) -> DataFrame:
    """The feature job over stored extraction tables, whatever tool wrote them.

    ``derived`` describes the tables of :data:`FEATURE_INPUTS` by name, or is a folder that
    holds them as Parquet.  Columns are matched by name; times and values may be text, and
    what does not read as one is null.  ``rules`` is a rule table or the path of a rule file.

    The CSV folder of hourly vasopressor start counts is written first, so the job stops
    before it stores anything if that folder exists (unless ``csv_mode`` is ``overwrite``).
    Stored are also the cohort, the typed lab events, the cleaned chart events and the hourly
    table, which is returned (only the cohort's stays with ``restrict_to_cohort``).
    """
    if isinstance(derived, str):
        derived = {name: StoredTable(f"{derived}/{name}") for name in FEATURE_INPUTS}
    t = {name: derived[name].read(spark, schema) for name, schema in FEATURE_INPUTS.items()}
    if isinstance(rules, str):
        rules = read_range_rules(spark, rules)
    cleaning.assert_unique_rules(rules)
    ranges = cleaning.item_ranges(t["items"], cleaning.range_rules(rules))
    export_csv(hourly.hourly_starts(t["icu_vasopressor_dur"], "vasonum"),
               f"{out_dir}/hourly_drug_starts_csv", schemas.HOURLY_STARTS, csv_mode)
    study = cohort.cohort(t["patients_static"], min_age, visit, min_icu_hours, max_icu_hours)
    first = run_together({
        "cohort": lambda: store_table(study, f"{out_dir}/cohort"),
        "labs": lambda: store_table(t["icustay_labevents"], f"{out_dir}/stay_lab_events"),
        "chart": lambda: store_table(cleaning.impute_outliers(t["icustay_chartevents"], ranges), f"{out_dir}/impute_outliers"),
    })
    table = store_table(hourly.hourly_measurements(first["chart"]), f"{out_dir}/hourly_measurements")
    return cohort.restrict_to_stays(table, first["cohort"]) if restrict_to_cohort else table


def store_feature_inputs(spark: SparkSession, tables_dir: str | Tables, out_dir: str, mode: str = "overwrite") -> None:
    """Store the extraction results that :func:`features_from_derived_tables` reads, under their names."""
    t = job_tables(spark, tables_dir)
    outputs = {
        "patients_static": cohort.patient_static(t["icustays"], t["admissions"], t["patients"]),
        "icustay_chartevents": extract.stay_chart_events(t["chartevents"], t["icustays"]),
        "icustay_labevents": extract.stay_lab_events(t["labevents"], t["icustays"]),
        "items": extract.item_dictionary(t["d_items"]),
        "icu_vasopressor_dur": extract.drug_episodes(t["drug_durations"], t["icustays"], "vasopressor"),
    }
    run_together({name: (lambda df=df, name=name: store_table(df, f"{out_dir}/{name}", mode)) for name, df in outputs.items()})


def vital_sign_events(t: Tables, stays: DataFrame) -> DataFrame:
    """Chart events of ``stays``, cleaned by the rules of all items that share a label."""
    ranges = cleaning.item_ranges(t["d_items"], cleaning.range_rules(t["variable_ranges"]), "all")
    events = cohort.restrict_to_stays(extract.stay_chart_events(t["chartevents"], t["icustays"]), stays)
    return cleaning.impute_outliers(events, ranges)


def cohort_hourly_panel(spark: SparkSession, tables_dir: str | Tables, out_dir: str, mode: str = "overwrite") -> DataFrame:
    """Store every hour of every cohort stay with its vital signs and treatment status (returned)."""
    t = job_tables(spark, tables_dir)
    study = cohort.cohort(cohort.patient_static(t["icustays"], t["admissions"], t["patients"]))
    hours = panel.hourly_panel(
        study, vital_sign_events(t, study), t["d_items"],
        extract.drug_episodes(t["drug_durations"], t["icustays"], "vasopressor"),
        extract.ventilation_episodes(t["ventilation_durations"], t["icustays"]))
    return store_table(hours, f"{out_dir}/cohort_hourly_panel", mode)


def cohort_treatment_forecast(spark: SparkSession, tables_dir: str | Tables, out_dir: str, mode: str = "overwrite",
                              seen: int = treatment.SEEN_HOURS, skipped: int = treatment.SKIPPED_HOURS,
                              forecast: int = treatment.FORECAST_HOURS) -> DataFrame:
    """Store the hourly panel, and from it the table for forecasting treatment (returned)."""
    hours = cohort_hourly_panel(spark, tables_dir, out_dir, mode)
    return store_table(treatment.treatment_forecast(hours, seen, skipped, forecast), f"{out_dir}/cohort_treatment_forecast", mode)


def cohort_mortality_risk(spark: SparkSession, tables_dir: str | Tables, out_dir: str, mode: str = "overwrite") -> DataFrame:
    """Store the first-day features of the cohort's stays; return each stay's expected hospital mortality."""
    t = job_tables(spark, tables_dir)
    study = cohort.cohort(cohort.patient_static(t["icustays"], t["admissions"], t["patients"]))
    signs = panel.hourly_vital_signs(vital_sign_events(t, study), t["d_items"])
    hours = panel.stay_hours(study).join(signs, ["icustay_id", "hour_start"])
    rows = store_table(outcomes.first_day_features(study, hours, t["admissions"]), f"{out_dir}/first_day_features", mode)
    return outcomes.mortality_risk(rows, ["age", *panel.VITAL_SIGNS]).select(*hourly.STAY_KEYS, "died", "risk")
