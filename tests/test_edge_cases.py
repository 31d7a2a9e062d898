"""Hand-written boundary cases for each operator, with expected rows written out.

All rows here are made up for the tests; unless stated, a stay runs from 08:00
to 20:00 on 2130-01-01.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from careline import schemas
from careline.functions.values import text_to_double
from careline.operators import cleaning, cohort, extract, hourly, quarantine
from careline.sources.files import export_csv, read_csv, write_csv


def ts(h, m=0, s=0, day=1):
    return dt.datetime(2130, 1, day, h, m, s)


def table(spark, schema, rows):
    """A DataFrame of ``schema`` from dicts; absent columns are null."""
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def stay(**kw):
    base = dict(row_id=1, subject_id=1, hadm_id=10, icustay_id=100, dbsource="metavision",
                first_careunit="MICU", last_careunit="MICU", intime=ts(8), outtime=ts(20))
    base.update(kw)
    return base


def chart(**kw):
    base = dict(row_id=1, subject_id=1, hadm_id=10, icustay_id=100, itemid=5, charttime=ts(12),
                value="1", valuenum=1.0, valueuom="bpm", error=0)
    base.update(kw)
    return base


def lab(**kw):
    base = dict(row_id=1, subject_id=1, hadm_id=10, itemid=7, charttime=ts(12), value="1",
                valuenum=1.0, valueuom="mg/dL")
    base.update(kw)
    return base


# ---------------------------------------------------------------- values and units


def test_text_to_double(spark):
    texts = [" 7.5 ", "NaN", "n/a", "", "1d", "Error", "-3", "1e3", ".5", "Infinity", None,
             "\t7\r\n", "nan", "1 2"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(text_to_double(F.col("t"))).collect()]
    assert got[0] == 7.5 and math.isnan(got[1])
    assert got[2] is None and got[3] is None and got[4] is None and got[5] is None
    assert got[6] == -3.0 and got[7] == 1000.0 and got[8] == 0.5 and got[9] == math.inf
    assert got[10] is None and got[11] == 7.0 and math.isnan(got[12]) and got[13] is None


def test_unit_conversions(spark):
    rows = [("16", "oz"), ("1", "LBS"), ("212", "Deg. F"), ("32", "?F"), ("10", "in"),
            ("5", "lb"), ("5", "°F"), ("5", "min"), ("5", None), ("abc", " lbs "), ("2", "Inches")]
    df = spark.createDataFrame(rows, "value string, valueuom string")
    got = extract.normalize_units(df).collect()
    assert got[0]["valueuom"] == "kg" and got[0]["value"] == pytest.approx(0.45359237)
    assert got[1]["valueuom"] == "kg" and got[1]["value"] == pytest.approx(0.45359237)
    assert got[2]["valueuom"] == "Deg C" and got[2]["value"] == pytest.approx(100.0)
    assert got[3]["valueuom"] == "Deg C" and got[3]["value"] == pytest.approx(0.0)
    assert got[4]["valueuom"] == "cm" and got[4]["value"] == pytest.approx(25.4)
    assert [(r["value"], r["valueuom"]) for r in got[5:9]] == [
        (5.0, "lb"), (5.0, "°F"), (5.0, "min"), (5.0, None)]
    assert got[9]["value"] is None and got[9]["valueuom"] == "kg"
    assert got[10]["valueuom"] == "cm" and got[10]["value"] == pytest.approx(5.08)


# ---------------------------------------------------------------- stay chart events


def test_chart_stay_bounds_and_error(spark):
    stays = table(spark, schemas.ICUSTAYS, [stay(), stay(icustay_id=101, outtime=None)])
    events = table(spark, schemas.CHARTEVENTS, [
        chart(row_id=1, charttime=ts(7, 59, 59)), chart(row_id=2, charttime=ts(8)),
        chart(row_id=3, charttime=ts(20)), chart(row_id=4, charttime=ts(20, 0, 1)),
        chart(row_id=5, error=None), chart(row_id=6, error=1), chart(row_id=7, valuenum=None),
        chart(row_id=8, icustay_id=101), chart(row_id=9, icustay_id=None),
        chart(row_id=10, value="NaN", valuenum=float("nan")),
        chart(row_id=11, charttime=ts(9), hadm_id=99, subject_id=2),
    ])
    got = extract.stay_chart_events(events, stays).collect()
    assert sorted(r["charttime"] for r in got) == sorted(
        [ts(8), ts(20), ts(12), ts(12), ts(9)])
    assert len(got) == 5
    # NaN values are kept; subject comes from the event, admission from the stay.
    nan_rows = [r for r in got if r["value"] is not None and math.isnan(r["value"])]
    assert len(nan_rows) == 1
    other = [r for r in got if r["charttime"] == ts(9)][0]
    assert other["subject_id"] == 2 and other["hadm_id"] == 10

    reasons = dict(quarantine.chart_events_quarantine(events, stays).select(
        "row_id", "reason").collect())
    assert reasons == {1: "outside_stay", 4: "outside_stay", 6: "error", 7: "no_number",
                       8: "open_stay", 9: "no_stay"}


def test_repeated_chart_rows_stay_repeated(spark):
    stays = table(spark, schemas.ICUSTAYS, [stay()])
    events = table(spark, schemas.CHARTEVENTS, [chart(), chart()])
    assert extract.stay_chart_events(events, stays).count() == 2


# ---------------------------------------------------------------- stay lab events


def test_lab_lookback_positive_and_repeats(spark):
    stays = table(spark, schemas.ICUSTAYS, [
        stay(), stay(icustay_id=101, intime=ts(23), outtime=ts(23, day=2))])
    labs = table(spark, schemas.LABEVENTS, [
        lab(row_id=1, charttime=ts(1, 59, 59)), lab(row_id=2, charttime=ts(2)),
        lab(row_id=3, valuenum=0.0), lab(row_id=4, valuenum=-1.0), lab(row_id=5, valuenum=None),
        lab(row_id=6, valuenum=float("nan")),
        lab(row_id=7, charttime=ts(15), value="7", valuenum=7.0),
        lab(row_id=8, charttime=ts(15), value="7", valuenum=7.0),
        lab(row_id=9, charttime=ts(15), value="7.0", valuenum=7.0),
        lab(row_id=10, charttime=ts(19), itemid=8),
        lab(row_id=11, hadm_id=None),
    ])
    got = extract.stay_lab_events(labs, stays).collect()
    by_time = sorted((r["charttime"], r["icustay_id"], r["value"]) for r in got)
    assert (ts(1, 59, 59), 100, 1.0) not in by_time
    assert (ts(2), 100, 1.0) in by_time
    assert [x for x in by_time if x[0] == ts(15)] == [(ts(15), 100, 7.0), (ts(15), 100, 7.0)]
    # A result at 19:00 lies in both stays' windows (the second starts at 23:00).
    assert sorted(x[1] for x in by_time if x[0] == ts(19)) == [100, 101]

    reasons = dict(quarantine.lab_events_quarantine(labs, stays).collect())
    assert reasons == {1: "outside_window", 3: "not_positive", 4: "not_positive",
                       5: "not_positive", 6: "not_positive", 11: "no_stay"}


# ---------------------------------------------------------------- notes


def test_notes_attach_rules(spark):
    stays = table(spark, schemas.ICUSTAYS, [stay(), stay(icustay_id=101, intime=ts(8, day=3),
                                                     outtime=ts(20, day=3))])
    notes = table(spark, schemas.NOTEEVENTS, [
        dict(row_id=1, subject_id=1, hadm_id=10, chartdate=dt.date(2130, 1, 1), charttime=None,
             category="Discharge summary", description="Report", text="a\r\nb", iserror=None),
        dict(row_id=2, subject_id=1, hadm_id=10, chartdate=dt.date(2130, 1, 2), charttime=None,
             category="Echo", description="Report", text="c", iserror=None),
        dict(row_id=3, subject_id=1, hadm_id=10, chartdate=dt.date(2130, 1, 1), charttime=ts(9),
             category="Nursing ", description="Note", text="µ – °", iserror=0),
        dict(row_id=4, subject_id=1, hadm_id=10, chartdate=dt.date(2130, 1, 1), charttime=ts(9),
             category="Nursing", description="Note", text="d", iserror=None),
    ])
    got = sorted((r["text"], r["icustay_id"]) for r in extract.stay_notes(notes, stays).collect())
    # Undated-time notes need chartdate <= intime; iserror = 0 drops; early notes reach later stays.
    assert got == [("a\r\nb", 100), ("a\r\nb", 101), ("c", 101), ("d", 100), ("d", 101)]


# ---------------------------------------------------------------- diagnosis codes


def test_diagnosis_codes_order_ties_and_ccs(spark):
    stays = table(spark, schemas.ICUSTAYS, [stay(), stay(icustay_id=101)])
    diag = table(spark, schemas.DIAGNOSES_ICD, [
        dict(row_id=1, subject_id=1, hadm_id=10, seq_num=2, icd9_code="B"),
        dict(row_id=2, subject_id=1, hadm_id=10, seq_num=1, icd9_code="Z"),
        dict(row_id=3, subject_id=1, hadm_id=10, seq_num=None, icd9_code="X"),
        dict(row_id=4, subject_id=1, hadm_id=10, seq_num=3, icd9_code=None),
        dict(row_id=5, subject_id=1, hadm_id=10, seq_num=3, icd9_code="A"),
    ])
    ccs = table(spark, schemas.CCS_DX, [dict(icd9_code="B", ccs_matched_id=1, ccs_group="g"),
                                        dict(icd9_code="B", ccs_matched_id=2, ccs_group="g")])
    without = {r["icustay_id"]: r["icd9_codes"] for r in extract.diagnosis_codes(diag, stays).collect()}
    assert without == {100: ["Z", "B", None, "A"], 101: ["Z", "B", None, "A"]}
    with_ccs = extract.diagnosis_codes(diag, stays, ccs).where("icustay_id = 100").first()
    assert with_ccs["icd9_codes"] == ["Z", "B", "B", None, "A"]


# ---------------------------------------------------------------- admissions and cohort


def test_admission_summary_rank_and_hours(spark):
    adm = table(spark, schemas.ADMISSIONS, [
        dict(row_id=1, subject_id=1, hadm_id=10, admittime=ts(9), dischtime=ts(10, 59)),
        dict(row_id=2, subject_id=1, hadm_id=11, admittime=ts(9), dischtime=ts(11, 1)),
        dict(row_id=3, subject_id=1, hadm_id=12, admittime=ts(15), dischtime=ts(13)),
        dict(row_id=4, subject_id=1, hadm_id=13, admittime=ts(10, 59), dischtime=ts(11, 1)),
    ])
    got = {r["row_id"]: (r["visit_id"], r["icudur"], r["admittime"])
           for r in cohort.admission_summary(adm).collect()}
    assert got[1] == (1, 1, dt.date(2130, 1, 1)) and got[2][0] == 1 and got[2][1] == 2
    assert got[4] == (2, 0, dt.date(2130, 1, 1))
    assert got[3] == (3, -2, dt.date(2130, 1, 1))


def test_cohort_bounds_ages_and_first_visit(spark):
    def stay_for(sid, hours, start_day=1, icu=None):
        return stay(subject_id=sid, hadm_id=sid * 10, icustay_id=icu or sid * 100,
                    intime=ts(0, day=start_day), outtime=ts(0, day=start_day) + dt.timedelta(hours=hours))

    stays = [stay_for(1, 11), stay_for(2, 12), stay_for(3, 240), stay_for(4, 241),
             stay_for(5, 24), stay_for(6, 24), stay_for(7, 24),
             stay_for(8, 6), stay_for(8, 48, start_day=5, icu=801)]
    dob_age = {1: 40, 2: 40, 3: 40, 4: 40, 5: 14, 6: 15, 7: 300, 8: 40}
    patients = [dict(subject_id=s, gender="F", dob=dt.datetime(2130 - a, 1, 1), expire_flag=0)
                for s, a in dob_age.items()]
    admissions = [dict(row_id=s, subject_id=s, hadm_id=s * 10, admittime=ts(0),
                       dischtime=ts(0, day=20), admission_type="EMERGENCY", insurance="Medicare",
                       ethnicity="WHITE") for s in dob_age]
    static = cohort.patient_static(table(spark, schemas.ICUSTAYS, stays),
                                   table(spark, schemas.ADMISSIONS, admissions),
                                   table(spark, schemas.PATIENTS, patients))
    kept = sorted(r["icustay_id"] for r in cohort.cohort(static).collect())
    assert kept == [200, 300, 600, 700]
    ages = {r["icustay_id"]: (r["age"], r["age_adjusted"]) for r in static.collect()}
    assert ages[700] == (300.0, 90.0) and ages[500] == (14.0, 14.0)


# ---------------------------------------------------------------- episodes and starts


def test_episode_containment_and_starts(spark):
    stays = table(spark, schemas.ICUSTAYS, [stay()])
    eps = table(spark, schemas.DRUG_DURATIONS, [
        dict(icustay_id=100, drug="vasopressor", vasonum=1, starttime=ts(8), endtime=ts(20)),
        dict(icustay_id=100, drug="vasopressor", vasonum=2, starttime=ts(7), endtime=ts(9)),
        dict(icustay_id=100, drug="vasopressor", vasonum=3, starttime=ts(19), endtime=ts(21)),
        dict(icustay_id=100, drug="vasopressor", vasonum=4, starttime=ts(12), endtime=ts(10)),
        dict(icustay_id=100, drug="vasopressor", vasonum=5, starttime=ts(13), endtime=None),
        dict(icustay_id=999, drug="vasopressor", vasonum=6, starttime=ts(13), endtime=ts(14)),
    ])
    kept = sorted(r["vasonum"] for r in extract.drug_episodes(eps, stays, "vasopressor").collect())
    assert kept == [1, 4]
    rejects = sorted(r["num"] for r in quarantine.episode_boundary_rejects(
        eps, table(spark, schemas.VENTILATION_DURATIONS, []), stays).collect())
    assert rejects == [2, 3, 5]

    starts = table(spark, schemas.DRUG_DURATIONS, [
        dict(icustay_id=100, drug="vasopressor", vasonum=1, starttime=ts(10, 5), endtime=ts(15)),
        dict(icustay_id=100, drug="vasopressor", vasonum=2, starttime=ts(10, 40), endtime=ts(10, 50)),
        dict(icustay_id=100, drug="vasopressor", vasonum=3, starttime=ts(10, 45), endtime=None),
    ])
    counts = hourly.hourly_starts(extract.drug_episodes(starts, stays, "vasopressor")).collect()
    assert [(r["windowstart"], r["windowend"], r["intervention_count"]) for r in counts] == [
        (ts(10), ts(11), 2)]


# ---------------------------------------------------------------- rules and cleaning


def test_item_ranges_shared_labels_and_case(spark):
    items = table(spark, schemas.D_ITEMS, [
        dict(itemid=1, label="Pulse"), dict(itemid=6, label="Pulse"), dict(itemid=5, label="SUGAR"),
        dict(itemid=9, label=None)])
    rules = table(spark, schemas.VARIABLE_RANGES, [
        dict(level2="Pulse", outlier_low=-5.0, valid_low=5.0, impute=30.0, valid_high=150.0,
             outlier_high=None),
        dict(level2="Sugar", outlier_low=0.0, valid_low=1.0, impute=10.0, valid_high=50.0,
             outlier_high=60.0)])
    last = [r["itemid"] for r in cleaning.item_ranges(items, cleaning.range_rules(rules)).collect()]
    every = sorted(r["itemid"] for r in cleaning.item_ranges(
        items, cleaning.range_rules(rules), "all").collect())
    assert last == [6] and every == [1, 6]


def test_repeated_rule_label_fails(spark):
    rules = table(spark, schemas.VARIABLE_RANGES, [
        dict(level2="Pulse", valid_low=5.0, impute=30.0, valid_high=150.0, outlier_low=0.0),
        dict(level2="Pulse", valid_low=6.0, impute=31.0, valid_high=151.0, outlier_low=0.0)])
    with pytest.raises(Exception, match="repeated plausibility rule label"):
        cleaning.range_rules(rules).collect()
    with pytest.raises(cleaning.DuplicateRuleError):
        cleaning.assert_unique_rules(rules)


def test_imputation_truth_table(spark):
    ranges = spark.createDataFrame([(5, 5.0, 150.0, 30.0)],
                                   "itemid long, valid_low double, valid_high double, impute double")
    values = [4.99, 5.0, 150.0, 150.01, float("nan"), None, float("inf"), float("-inf")]
    events = spark.createDataFrame([(5, v) for v in values] + [(6, float("nan"))],
                                   "itemid long, value double")
    once = cleaning.impute_outliers(events, ranges)
    got = [r["value"] for r in once.collect()]
    assert got[:8] == [30.0, 5.0, 150.0, 30.0, 30.0, None, 30.0, 30.0]
    assert math.isnan(got[8])
    twice = [r["value"] for r in cleaning.impute_outliers(once, ranges).collect()]
    assert twice[:8] == got[:8]


# ---------------------------------------------------------------- hourly buckets


def test_hourly_buckets_and_drops(spark):
    rows = [(1, 10, 100, ts(10), 5, 2.0, "bpm"), (1, 10, 100, ts(10, 59, 59), 5, 4.0, "bpm"),
            (1, 10, 100, ts(11), 5, 6.0, "bpm"), (1, 10, 100, ts(11, 30), 5, 1.0, None),
            (1, 10, 100, ts(11, 30), 5, None, "bpm"), (1, 10, 100, ts(11, 30), 5, float("nan"), "bpm")]
    events = spark.createDataFrame(rows, schemas.STAY_EVENTS)
    got = sorted((r["charttime_start"], r["charttime_end"], r["value_sum"], r["value_avg"],
                  r["value_count"]) for r in hourly.hourly_measurements(events).collect())
    assert got == [(ts(10), ts(11), 6.0, 3.0, 2), (ts(11), ts(12), 6.0, 6.0, 1)]
    day = hourly.daily_measurements(events).collect()
    assert [(r["charttime_start"], r["charttime_end"], r["value_count"]) for r in day] == [
        (ts(0), ts(0, day=2), 3)]


# ---------------------------------------------------------------- CSV


def test_csv_round_trip_and_modes(spark, scratch_dir):
    schema = schemas.PATIENT_STATIC
    row = dict(subject_id=1, hadm_id=10, icustay_id=100, dob=dt.datetime(1830, 1, 1, 0, 0, 0, 1),
               gender="", admittime=ts(8, 0, 0), dischtime=None, intime=ts(9, 1, 2),
               outtime=ts(9, 1, 3), admission_type='say "hi", ok', insurance=" x ",
               first_careunit="line\nbreak", age=299.0, age_adjusted=90.0, icudur=0, visit=1)
    df = table(spark, schema, [row])
    path = os.path.join(scratch_dir, "out.csv")
    back = export_csv(df, path, schema).collect()
    assert back == df.collect()
    with pytest.raises(Exception):
        write_csv(df, path)
    write_csv(df.union(df), path, mode="overwrite")
    assert read_csv(spark, path, schema).count() == 2


def test_range_rules_from_csv(spark, small_tables, scratch_dir):
    from careline.sources.rules import read_range_rules

    rules = read_range_rules(spark, os.path.join(small_tables, "variable_ranges.parquet"))
    path = os.path.join(scratch_dir, "variable_ranges.csv")
    write_csv(rules.coalesce(1), path)
    from_csv = read_range_rules(spark, path)
    assert from_csv.schema == rules.schema
    assert sorted(cleaning.range_rules(from_csv).collect()) == sorted(
        cleaning.range_rules(rules).collect())


def test_typed_events_from_text_columns(spark):
    raw = spark.createDataFrame(
        [("1", "10", "100", "2130-01-01 08:00:00", "5", " 7.5 ", "bpm"),
         ("1", "10", "100", "not a time", "5", "n/a", None)],
        "SUBJECT_ID string, HADM_ID string, ICUSTAY_ID string, CHARTTIME string, ITEMID string, "
        "VALUE string, VALUEUOM string")
    typed = extract.typed_events(raw)
    assert typed.schema == schemas.STAY_EVENTS
    rows = typed.collect()
    assert rows[0]["charttime"] == ts(8) and rows[0]["value"] == 7.5 and rows[0]["itemid"] == 5
    assert rows[1]["charttime"] is None and rows[1]["value"] is None


@pytest.mark.parametrize("fmt", ["json", "csv", "orc"])
def test_tables_read_any_spark_format(spark, small_tables, scratch_dir, fmt):
    from careline.sources.tables import Tables

    source = Tables(spark, small_tables)
    target = os.path.join(scratch_dir, fmt)
    from careline.sources.files import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS

    micros = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    write = {"csv": CSV_WRITE_OPTIONS, "json": micros}.get(fmt, {})
    read = {"csv": CSV_READ_OPTIONS, "json": micros}.get(fmt, {})
    for name in ("chartevents", "icustays"):
        source[name].write.options(**write).format(fmt).save(os.path.join(target, f"{name}.{fmt}"))
    other = Tables(spark, target, fmt, **read)
    import helpers

    got = helpers.rows_of_spark(extract.stay_chart_events(other["chartevents"], other["icustays"]))
    want = helpers.rows_of_spark(extract.stay_chart_events(source["chartevents"], source["icustays"]))
    result = helpers.diff(got, want)
    assert result is None, result


def test_range_audit_threshold_null_and_nan(spark):
    events = spark.createDataFrame(
        [(7, 300.0), (7, 299.99), (7, None), (7, float("nan")), (8, 500.0)],
        "itemid long, value double")
    got = sorted(r["value"] for r in cleaning.range_audit(events, 7, 300.0).collect())
    assert got == [300.0]
    assert cleaning.range_audit(events, 7, -1.0).count() == 3


def test_folder_tables_and_sql_views(spark, small_tables, scratch_dir):
    from careline.sources.tables import Tables

    source = Tables(spark, small_tables)
    folder = os.path.join(scratch_dir, "icu")
    for name in ("chartevents", "icustays"):
        source[name].write.parquet(os.path.join(folder, name))
    tables = Tables(spark, folder, pattern="{name}")
    assert sorted(tables.register_views(prefix="t_")) == ["t_chartevents", "t_icustays"]
    via_sql = spark.sql(
        "SELECT count(*) AS n FROM t_chartevents c JOIN t_icustays s ON c.icustay_id = s.icustay_id"
    ).first()["n"]
    assert via_sql == source["chartevents"].join(source["icustays"], "icustay_id").count()


def test_csv_round_trip_of_code_lists(spark, small_tables, scratch_dir):
    import helpers
    from careline.queries import extraction

    codes = extraction.diagnosis_codes(spark, small_tables)
    back = export_csv(codes, os.path.join(scratch_dir, "codes.csv"), codes.schema)
    assert [(f.name, f.dataType.simpleString()) for f in back.schema.fields] == [
        (f.name, f.dataType.simpleString()) for f in codes.schema.fields]
    result = helpers.diff(helpers.rows_of_spark(back), helpers.rows_of_spark(codes))
    assert result is None, result
