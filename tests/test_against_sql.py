"""Every query with a SQL statement of its result agrees with DuckDB on the same tables."""

from __future__ import annotations

import pytest

import helpers
from careline.queries import aggregates, cleaning, cohort, extraction, jobs, reports, streams, treatment

PAIRS = {
    "item_dictionary": (extraction.item_dictionary, extraction.ITEM_DICTIONARY_SQL),
    "normalize_chart_units": (extraction.normalize_chart_units, extraction.NORMALIZE_CHART_UNITS_SQL),
    "normalize_lab_units": (extraction.normalize_lab_units, extraction.NORMALIZE_LAB_UNITS_SQL),
    "stay_chart_events": (extraction.stay_chart_events, extraction.STAY_CHART_EVENTS_SQL),
    "stay_lab_events": (extraction.stay_lab_events, extraction.STAY_LAB_EVENTS_SQL),
    "stay_notes": (extraction.stay_notes, extraction.STAY_NOTES_SQL),
    "stay_chart_events_labeled": (extraction.stay_chart_events_labeled,
                                  extraction.STAY_CHART_EVENTS_LABELED_SQL),
    "stay_lab_events_labeled": (extraction.stay_lab_events_labeled,
                                extraction.STAY_LAB_EVENTS_LABELED_SQL),
    "notes_per_stay": (extraction.notes_per_stay, extraction.NOTES_PER_STAY_SQL),
    "diagnosis_codes": (extraction.diagnosis_codes, extraction.DIAGNOSIS_CODES_SQL),
    "episodes_adenosine": (extraction.episodes_adenosine, extraction.EPISODES_ADENOSINE_SQL),
    "episodes_dobutamine": (extraction.episodes_dobutamine, extraction.EPISODES_DOBUTAMINE_SQL),
    "episodes_dopamine": (extraction.episodes_dopamine, extraction.EPISODES_DOPAMINE_SQL),
    "episodes_epinephrine": (extraction.episodes_epinephrine, extraction.EPISODES_EPINEPHRINE_SQL),
    "episodes_milrinone": (extraction.episodes_milrinone, extraction.EPISODES_MILRINONE_SQL),
    "episodes_norepinephrine": (extraction.episodes_norepinephrine,
                                extraction.EPISODES_NOREPINEPHRINE_SQL),
    "episodes_phenylephrine": (extraction.episodes_phenylephrine,
                               extraction.EPISODES_PHENYLEPHRINE_SQL),
    "episodes_vasopressin": (extraction.episodes_vasopressin, extraction.EPISODES_VASOPRESSIN_SQL),
    "episodes_vasopressor": (extraction.episodes_vasopressor, extraction.EPISODES_VASOPRESSOR_SQL),
    "episodes_ventilation": (extraction.episodes_ventilation, extraction.EPISODES_VENTILATION_SQL),
    "admission_summary": (cohort.admission_summary, cohort.ADMISSION_SUMMARY_SQL),
    "patient_static": (cohort.patient_static, cohort.PATIENT_STATIC_SQL),
    "cohort": (cohort.cohort, cohort.COHORT_SQL),
    "admission_cohort": (cohort.admission_cohort, cohort.ADMISSION_COHORT_SQL),
    "stays_per_subject": (cohort.stays_per_subject, cohort.STAYS_PER_SUBJECT_SQL),
    "cohort_hourly_measurements": (cohort.cohort_hourly_measurements,
                                   cohort.COHORT_HOURLY_MEASUREMENTS_SQL),
    "cohort_drug_starts": (cohort.cohort_drug_starts, cohort.COHORT_DRUG_STARTS_SQL),
    "cohort_diagnosis_codes": (cohort.cohort_diagnosis_codes, cohort.COHORT_DIAGNOSIS_CODES_SQL),
    "cohort_notes": (cohort.cohort_notes, cohort.COHORT_NOTES_SQL),
    "cohort_hourly_lab_measurements": (cohort.cohort_hourly_lab_measurements,
                                       cohort.COHORT_HOURLY_LAB_MEASUREMENTS_SQL),
    "cohort_ventilation_starts": (cohort.cohort_ventilation_starts,
                                  cohort.COHORT_VENTILATION_STARTS_SQL),
    "cohort_daily_measurements": (cohort.cohort_daily_measurements,
                                  cohort.COHORT_DAILY_MEASUREMENTS_SQL),
    "imputed_hourly_lab_measurements": (aggregates.imputed_hourly_lab_measurements,
                                        aggregates.IMPUTED_HOURLY_LAB_MEASUREMENTS_SQL),
    "lab_unit_conversion_summary": (reports.lab_unit_conversion_summary,
                                    reports.LAB_UNIT_CONVERSION_SUMMARY_SQL),
    "range_rules": (cleaning.range_rules, cleaning.RANGE_RULES_SQL),
    "item_ranges": (cleaning.item_ranges, cleaning.ITEM_RANGES_SQL),
    "item_ranges_all": (cleaning.item_ranges_all, cleaning.ITEM_RANGES_ALL_SQL),
    "impute_outliers": (cleaning.impute_outliers, cleaning.IMPUTE_OUTLIERS_SQL),
    "imputed_lab_events": (cleaning.imputed_lab_events, cleaning.IMPUTED_LAB_EVENTS_SQL),
    "range_audit": (cleaning.range_audit, cleaning.RANGE_AUDIT_SQL),
    "hourly_measurements": (aggregates.hourly_measurements, aggregates.HOURLY_MEASUREMENTS_SQL),
    "daily_measurements": (aggregates.daily_measurements, aggregates.DAILY_MEASUREMENTS_SQL),
    "hourly_lab_measurements": (aggregates.hourly_lab_measurements,
                                aggregates.HOURLY_LAB_MEASUREMENTS_SQL),
    "hourly_drug_starts": (aggregates.hourly_drug_starts, aggregates.HOURLY_DRUG_STARTS_SQL),
    "hourly_ventilation_starts": (aggregates.hourly_ventilation_starts,
                                  aggregates.HOURLY_VENTILATION_STARTS_SQL),
    "hourly_drug_starts_by_drug": (aggregates.hourly_drug_starts_by_drug,
                                   aggregates.HOURLY_DRUG_STARTS_BY_DRUG_SQL),
    "unit_conversion_summary": (reports.unit_conversion_summary, reports.UNIT_CONVERSION_SUMMARY_SQL),
    "stay_event_counts": (reports.stay_event_counts, reports.STAY_EVENT_COUNTS_SQL),
    "imputation_summary": (reports.imputation_summary, reports.IMPUTATION_SUMMARY_SQL),
    "item_coverage": (reports.item_coverage, reports.ITEM_COVERAGE_SQL),
    "chart_events_quarantine": (reports.chart_events_quarantine, reports.CHART_EVENTS_QUARANTINE_SQL),
    "lab_events_quarantine": (reports.lab_events_quarantine, reports.LAB_EVENTS_QUARANTINE_SQL),
    "episode_boundary_rejects": (reports.episode_boundary_rejects,
                                 reports.EPISODE_BOUNDARY_REJECTS_SQL),
    "csv_export": (jobs.csv_export, jobs.CSV_EXPORT_SQL),
    "cohort_csv_export": (jobs.cohort_csv_export, jobs.COHORT_CSV_EXPORT_SQL),
    "chart_hourly_job": (jobs.chart_hourly_job, jobs.CHART_HOURLY_JOB_SQL),
    "lab_hourly_job": (jobs.lab_hourly_job, jobs.LAB_HOURLY_JOB_SQL),
    "vasopressor_csv_job": (jobs.vasopressor_csv_job, jobs.VASOPRESSOR_CSV_JOB_SQL),
    "cohort_job": (jobs.cohort_job, jobs.COHORT_JOB_SQL),
    "feature_extraction_job": (jobs.feature_extraction_job, jobs.FEATURE_EXTRACTION_JOB_SQL),
    "features_from_derived_tables": (jobs.features_from_derived_tables, jobs.FEATURES_FROM_DERIVED_TABLES_SQL),
    "cohort_hourly_panel": (jobs.cohort_hourly_panel, jobs.COHORT_HOURLY_PANEL_SQL),
    "cohort_outcomes": (cohort.cohort_outcomes, cohort.COHORT_OUTCOMES_SQL),
    "cohort_attrition": (cohort.cohort_attrition, cohort.COHORT_ATTRITION_SQL),
    "cohort_stay_event_counts": (cohort.cohort_stay_event_counts, cohort.COHORT_STAY_EVENT_COUNTS_SQL),
    "stay_diagnosis_groups": (extraction.stay_diagnosis_groups, extraction.STAY_DIAGNOSIS_GROUPS_SQL),
    "cohort_characteristics": (cohort.cohort_characteristics, cohort.COHORT_CHARACTERISTICS_SQL),
    "cohort_note_terms": (cohort.cohort_note_terms, cohort.COHORT_NOTE_TERMS_SQL),
    "uncleaned_items": (cleaning.uncleaned_items, cleaning.UNCLEANED_ITEMS_SQL),
    "treatment_courses": (treatment.treatment_courses, treatment.TREATMENT_COURSES_SQL),
    "treatment_response": (treatment.treatment_response, treatment.TREATMENT_RESPONSE_SQL),
    "cohort_treatment_forecast": (treatment.cohort_treatment_forecast, treatment.COHORT_TREATMENT_FORECAST_SQL),
    "chart_events_stream_ingest": (streams.chart_events_stream_ingest,
                                   streams.CHART_EVENTS_STREAM_INGEST_SQL),
    "lab_events_stream_ingest": (streams.lab_events_stream_ingest,
                                 streams.LAB_EVENTS_STREAM_INGEST_SQL),
    "notes_stream_ingest": (streams.notes_stream_ingest, streams.NOTES_STREAM_INGEST_SQL),
    "hourly_measurements_stream": (streams.hourly_measurements_stream,
                                   streams.HOURLY_MEASUREMENTS_STREAM_SQL),
    "hourly_drug_starts_stream": (streams.hourly_drug_starts_stream,
                                  streams.HOURLY_DRUG_STARTS_STREAM_SQL),
    "hourly_ventilation_starts_stream": (streams.hourly_ventilation_starts_stream,
                                         streams.HOURLY_VENTILATION_STARTS_STREAM_SQL),
    "hourly_lab_measurements_stream": (streams.hourly_lab_measurements_stream,
                                       streams.HOURLY_LAB_MEASUREMENTS_STREAM_SQL),
}


@pytest.fixture(scope="module")
def odd_db(odd_tables):
    return helpers.duck(odd_tables)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_odd_tables_agree_with_sql(spark, odd_tables, odd_db, name):
    query, sql = PAIRS[name]
    result = helpers.diff(helpers.rows_of_spark(query(spark, odd_tables)),
                          helpers.rows_of_sql(odd_db, sql))
    assert result is None, result


@pytest.mark.parametrize("name", ["stay_chart_events", "stay_lab_events", "hourly_measurements",
                                  "diagnosis_codes", "patient_static", "stay_notes",
                                  "cohort_hourly_panel", "cohort_outcomes", "cohort_attrition",
                                  "stay_diagnosis_groups", "cohort_characteristics", "cohort_note_terms",
                                  "uncleaned_items", "treatment_courses", "treatment_response",
                                  "cohort_treatment_forecast"])
def test_small_tables_agree_with_sql(spark, small_tables, name):
    query, sql = PAIRS[name]
    result = helpers.diff(helpers.rows_of_spark(query(spark, small_tables)),
                          helpers.rows_of_sql(helpers.duck(small_tables), sql))
    assert result is None, result
