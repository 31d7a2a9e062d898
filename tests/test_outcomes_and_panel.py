"""The hourly panel, outcomes, expected mortality, attrition and diagnosis groups: boundary cases written out.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from careline import schemas
from careline.operators import extract, outcomes, panel
from careline.plans import jobs
from careline.queries import aggregates
from careline.queries import cohort as cohort_queries
from careline.queries import jobs as job_queries
from careline.sources.files import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, read_csv
from careline.sources.stored import StoredTable
from careline.sources.tables import MissingColumnError, Tables


def at(day, hour=0, minute=0, second=0, micro=0):
    return dt.datetime(2130, 1, 1, hour, minute, second, micro) + dt.timedelta(days=day)


def test_panel_has_every_hour(spark):
    stays = spark.createDataFrame([(1, 10, 100, at(0, 8, 59, 59, 999999), at(0, 12)), (2, 20, 200, at(0, 8), None)],
                                  "subject_id bigint, hadm_id bigint, icustay_id bigint, intime timestamp_ntz, outtime timestamp_ntz")
    items = spark.createDataFrame([(1, "Heart Rate"), (2, "Heart Rate"), (3, "heart rate"), (4, None)], "itemid bigint, label string")
    events = spark.createDataFrame(
        [(1, 10, 100, at(0, 9), 1, 60.0, "bpm"), (1, 10, 100, at(0, 9, 59, 59), 2, 90.0, "/min"), (1, 10, 100, at(0, 9), 1, 60.0, "bpm"),
         (1, 10, 100, at(0, 10), 1, float("nan"), "bpm"), (1, 10, 100, at(0, 10), 1, 5.0, None), (1, 10, 100, at(0, 11), 3, 7.0, "bpm")],
        schemas.STAY_EVENTS)
    episode = "icustay_id bigint, starttime timestamp_ntz, endtime timestamp_ntz"
    # One ends on the full hour, one begins there, one ends before it starts.
    drugs = spark.createDataFrame([(100, at(0, 9, 30), at(0, 10)), (100, at(0, 12), at(0, 11))], episode)
    air = spark.createDataFrame([(100, at(0, 11), at(0, 11)), (100, at(0, 11), at(0, 12))], episode)
    got = panel.hourly_panel(stays, events, items, drugs, air).orderBy("hour").collect()
    assert [(r.hour, r.hour_start, r.heart_rate, r.temperature, r.vasopressor, r.ventilated) for r in got] == [
        (0, at(0, 8), None, None, False, False), (1, at(0, 9), 70.0, None, True, False), (2, at(0, 10), None, None, True, False),
        (3, at(0, 11), None, None, False, True), (4, at(0, 12), None, None, False, True)]


def test_outcomes_at_the_bounds(spark):
    """Readmission exactly at discharge and after exactly 30 days counts, a microsecond later it does not."""
    gaps = {1: dt.timedelta(0), 2: dt.timedelta(days=30), 3: dt.timedelta(days=30, microseconds=1), 4: dt.timedelta(microseconds=-1)}
    stays = [(s, s * 10, s * 100, at(0), at(2), at(3)) for s in (*gaps, 5)]
    admissions = [(s, s * 10, at(0), at(2) if s == 1 else at(2, 0, 0, 1) if s == 2 else None, int(s < 3)) for s in (*gaps, 5)]
    admissions += [(s, s * 10 + 1, at(3) + gap, None, 0) for s, gap in gaps.items()]
    static = spark.createDataFrame(stays, "subject_id bigint, hadm_id bigint, icustay_id bigint, intime timestamp_ntz, "
                                          "outtime timestamp_ntz, dischtime timestamp_ntz")
    table = spark.createDataFrame(admissions, "subject_id bigint, hadm_id bigint, admittime timestamp_ntz, deathtime timestamp_ntz, "
                                              "hospital_expire_flag int")
    got = {r.subject_id: tuple(r[3:]) for r in outcomes.stay_outcomes(static, table).collect()}
    assert got == {1: (True, True, True), 2: (False, True, True), 3: (False, False, False), 4: (False, False, False),
                   5: (False, False, False)}


def test_attrition_without_stays(spark, small_tables):
    empty = spark.createDataFrame([], schemas.PATIENT_STATIC)
    assert [(r.step, r.stays, r.patients, r.excluded) for r in outcomes.attrition(empty).collect()] == [(k, 0, 0, 0) for k in (1, 2, 3, 4)]
    last = cohort_queries.cohort_attrition(spark, small_tables).where("step = 4").first()
    assert last.stays == cohort_queries.cohort(spark, small_tables).count()


def test_diagnosis_groups(spark):
    diagnoses = spark.createDataFrame([(1, 1, 10, 3, "A"), (2, 1, 10, 2, "A"), (3, 1, 10, 1, "B"), (4, 1, 10, None, "C"), (5, 1, 10, 4, "a")],
                                      schemas.DIAGNOSES_ICD)
    stays = spark.createDataFrame([(1, 10, 100), (1, 10, 101), (2, 10, 102)], "subject_id bigint, hadm_id bigint, icustay_id bigint")
    groups = spark.createDataFrame([("A", 1, "x"), ("A", 1, "x"), ("A", 2, "y"), ("B", 1, "x"), ("C", 3, "z")], schemas.CCS_DX)
    got = sorted(tuple(r) for r in extract.stay_diagnosis_groups(diagnoses, stays, groups).collect())
    assert got == [(s, *g) for s in (100, 101) for g in ((1, "x", 2, 1), (2, "y", 1, 2))]


def newton(x, y, penalty):
    """The same minimum by a plain solver in memory."""
    x = np.column_stack([np.ones(len(y)), x])
    ridge, w = np.diag([0.0, *[2 * penalty] * (x.shape[1] - 1)]), np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(y) + ridge, x.T @ (p - y) / len(y) + ridge @ w)
    return 1 / (1 + np.exp(-x @ w))


def test_risk_equals_a_plain_solver(spark):
    rng = np.random.default_rng(3)
    a, b = rng.normal(60, 20, 300), rng.normal(size=300)
    died = rng.random(300) < 1 / (1 + np.exp(-(a - 80) / 10 - b))
    missing = rng.random(300) < 0.2
    rows = [(float(x), None if m else float(z), 7.0, bool(d)) for x, z, m, d in zip(a, b, missing, died)]
    got = outcomes.mortality_risk(spark.createDataFrame(rows, "a double, b double, same double, died boolean"), ["a", "b", "same"])
    known = b[~missing]
    x = np.column_stack([(a - a.mean()) / a.std(ddof=1), np.where(missing, 0, (b - known.mean()) / known.std(ddof=1))])
    assert np.allclose(sorted(r.risk for r in got.collect()), sorted(newton(x, died, outcomes.PENALTY)), atol=1e-9)


@pytest.mark.parametrize("died, risk", [(True, 1.0), (False, 0.0)])
def test_risk_with_one_outcome(spark, died, risk):
    rows = spark.createDataFrame([(1.0, died), (None, died)], "a double, died boolean")
    assert [r.risk for r in outcomes.mortality_risk(rows, ["a"]).collect()] == [risk, risk]


def test_mean_risk_is_the_share_of_deaths(spark, small_tables):
    got = job_queries.cohort_mortality_risk(spark, small_tables).toPandas()
    assert len(got) == cohort_queries.cohort(spark, small_tables).count()
    assert got["risk"].mean() == pytest.approx(got["died"].mean(), abs=1e-9)


@pytest.mark.parametrize("fmt", ["csv", "json", "orc"])
def test_features_from_any_format(spark, small_tables, scratch_dir, fmt):
    """Columns renamed and reordered, times and values as text, and one row with text that is neither."""
    jobs.store_feature_inputs(spark, small_tables, f"{scratch_dir}/parquet")
    write = {"csv": CSV_WRITE_OPTIONS, "json": {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}}.get(fmt, {})
    for name in jobs.FEATURE_INPUTS:
        df = spark.read.parquet(f"{scratch_dir}/parquet/{name}")
        df = df.select(*[df[c].alias(c.upper()) for c in reversed(df.columns)])
        if name == "icustay_chartevents":
            text = df.selectExpr(*[f"CAST({c} AS STRING) AS {c}" if c in ("VALUE", "CHARTTIME") else c for c in df.columns])
            df = text.unionByName(text.limit(1).selectExpr("* EXCEPT (CHARTTIME)", "'soon' AS CHARTTIME")).unionByName(
                text.limit(1).selectExpr("* EXCEPT (VALUE)", "'n/a' AS VALUE"))
        df.write.format(fmt).options(**write).save(f"{scratch_dir}/{fmt}/{name}")
    stored = {n: StoredTable(f"{scratch_dir}/{fmt}/{n}", fmt, CSV_READ_OPTIONS if fmt == "csv" else {}) for n in jobs.FEATURE_INPUTS}
    rules, out = Tables(spark, small_tables)["variable_ranges"], f"{scratch_dir}/features"
    got = jobs.features_from_derived_tables(spark, stored, out, rules)
    keys = lambda df: sorted((tuple(r[:7]), round(r.value_sum, 6), r.value_count) for r in df.collect())
    assert keys(got) == keys(aggregates.hourly_measurements(spark, small_tables))
    starts = read_csv(spark, f"{out}/hourly_drug_starts_csv", schemas.HOURLY_STARTS)
    assert starts.count() == aggregates.hourly_drug_starts(spark, small_tables).count()
    assert spark.read.parquet(f"{out}/cohort").count() == cohort_queries.cohort(spark, small_tables).count()
    assert dict(spark.read.parquet(f"{out}/stay_lab_events").dtypes)["value"] == "double"


def test_features_stop_at_an_existing_csv_folder(spark, small_tables, scratch_dir):
    jobs.store_feature_inputs(spark, small_tables, f"{scratch_dir}/derived")
    os.makedirs(f"{scratch_dir}/out/hourly_drug_starts_csv")
    rules = Tables(spark, small_tables)["variable_ranges"]
    with pytest.raises(Exception, match="exist"):
        jobs.features_from_derived_tables(spark, f"{scratch_dir}/derived", f"{scratch_dir}/out", rules)
    assert os.listdir(f"{scratch_dir}/out") == ["hourly_drug_starts_csv"]
    with pytest.raises(MissingColumnError, match="label"):
        StoredTable(f"{scratch_dir}/derived/icu_vasopressor_dur").read(spark, schemas.ITEMS)
