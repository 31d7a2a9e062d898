"""Invariants, plan shape and accuracy of approximate reports on the test table sets."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from careline import schemas
from careline.operators import cleaning, extract, hourly, quarantine, reports
from careline.queries import aggregates, cleaning as cleaning_queries, reports as report_queries
from careline.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# ---------------------------------------------------------------- invariants


def test_imputation_keeps_rows_and_is_idempotent(spark, odd_tables):
    t = Tables(spark, odd_tables)
    events = extract.stay_chart_events(t["chartevents"], t["icustays"])
    ranges = cleaning_queries.per_item_rules(t)
    once = cleaning.impute_outliers(events, ranges)
    twice = cleaning.impute_outliers(once, ranges)
    assert once.count() == events.count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_hourly_counts_add_up_to_complete_rows(spark, odd_tables):
    t = Tables(spark, odd_tables)
    events = cleaning.impute_outliers(extract.stay_chart_events(t["chartevents"], t["icustays"]),
                                      cleaning_queries.per_item_rules(t))
    complete = hourly.complete_measurements(events).count()
    table = hourly.hourly_measurements(events)
    assert [(f.name, f.dataType) for f in table.schema.fields] == [
        (f.name, f.dataType) for f in schemas.BUCKET_AGGREGATES.fields]
    total = table.agg(F.sum("value_count")).first()[0]
    assert total == complete


def test_kept_plus_quarantined_is_the_input(spark, odd_tables):
    t = Tables(spark, odd_tables)
    kept = extract.stay_chart_events(t["chartevents"], t["icustays"]).count()
    rejected = quarantine.chart_events_quarantine(t["chartevents"], t["icustays"])
    assert kept + rejected.count() == t["chartevents"].count()
    reasons = {r["reason"] for r in rejected.select("reason").distinct().collect()}
    assert reasons <= set(quarantine.CHART_REASONS)
    lab_reasons = {r["reason"] for r in quarantine.lab_events_quarantine(
        t["labevents"], t["icustays"]).select("reason").distinct().collect()}
    assert lab_reasons <= set(quarantine.LAB_REASONS)


def test_results_ignore_partitioning_and_time_zone(spark, odd_tables):
    base = aggregates.hourly_measurements(spark, odd_tables)
    expected = base.collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = aggregates.hourly_measurements(spark, odd_tables).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    key = lambda r: (r["icustay_id"], r["itemid"], r["valueuom"], r["charttime_start"])
    a, b = sorted(expected, key=key), sorted(other, key=key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert key(x) == key(y) and x["value_count"] == y["value_count"]
        assert math.isclose(x["value_sum"], y["value_sum"], rel_tol=1e-9, abs_tol=1e-9)


# ---------------------------------------------------------------- plan shape


def _batch_queries():
    from careline.queries import cohort as cohort_queries, extraction

    modules = (extraction, cohort_queries, cleaning_queries, aggregates, report_queries)
    found = {}
    for module in modules:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ \
                    and not name.startswith("_") and name != "per_item_rules" \
                    and getattr(fn, "__code__", None) is not None \
                    and fn.__code__.co_varnames[:2] == ("spark", "tables_dir"):
                found[name] = fn
    for name in ("episodes_adenosine", "episodes_vasopressor"):
        found[name] = getattr(extraction, name)
    return found


BATCH_QUERIES = _batch_queries()


@pytest.mark.parametrize("name", sorted(BATCH_QUERIES))
def test_plans_stay_in_the_jvm_without_pair_joins(spark, small_tables, name):
    df = BATCH_QUERIES[name](spark, small_tables)
    qe = df._jdf.queryExecution()
    plan = qe.executedPlan().toString() + qe.optimizedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_cleaning_does_not_shuffle_events(spark, small_tables):
    t = Tables(spark, small_tables)
    events = t["chartevents"].select("itemid", F.col("valuenum").alias("value"))
    df = cleaning.impute_outliers(events, cleaning_queries.per_item_rules(t))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "broadcast" in plan.lower()
    assert "SortMergeJoin" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, small_tables):
    df = extract.stay_chart_events(Tables(spark, small_tables)["chartevents"],
                                   Tables(spark, small_tables)["icustays"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "storetime" not in plan and "row_id" not in plan
    assert "IsNotNull(valuenum)" in plan


# ---------------------------------------------------------------- approximate reports


def test_quantiles_within_one_percent_of_rank(spark, odd_tables):
    t = Tables(spark, odd_tables)
    events = extract.stay_chart_events(t["chartevents"], t["icustays"])
    got = {r["itemid"]: r for r in reports.item_value_quantiles(events).collect()}
    real = events.where(F.col("value").isNotNull() & ~F.isnan("value"))
    values: dict[int, list[float]] = {}
    for r in real.select("itemid", "value").collect():
        values.setdefault(r["itemid"], []).append(r["value"])
    assert set(got) == set(values)
    for item, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[item]["rows"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            v = got[item][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (item, col, v)
            target = q * n
            assert min(abs(r - target) for r in ranks) <= slack + 1, (item, col)


def test_distinct_patients_within_five_percent(spark, odd_tables):
    ce = Tables(spark, odd_tables)["chartevents"]
    approx = {r["itemid"]: (r["rows"], r["patients"])
              for r in reports.distinct_patients_per_item(ce).collect()}
    exact = {r["itemid"]: (r["rows"], r["patients"]) for r in ce.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("subject_id").alias("patients")).collect()}
    assert approx.keys() == exact.keys()
    for item, (rows, patients) in exact.items():
        assert approx[item][0] == rows
        assert abs(approx[item][1] - patients) <= 0.05 * patients


@pytest.mark.parametrize("query", [extract.stay_lab_events, quarantine.lab_events_quarantine])
def test_hot_admission_is_split_in_lab_join(spark, query):
    """Eight in ten lab rows (made up here) belong to one admission; with broadcast off
    and forced skew handling, AQE splits that admission across tasks."""
    import datetime as dt

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    base = dt.datetime(2130, 1, 1)
    try:
        stays = spark.createDataFrame(
            [(i, i, i, 100 + i, "x", "M", "M", base, base + dt.timedelta(days=30)) for i in range(20)],
            schemas.ICUSTAYS)
        labs = spark.range(60000).select(
            F.col("id").alias("row_id"), F.lit(1).cast("long").alias("subject_id"),
            F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id") % 20).cast("long")
            .alias("hadm_id"),
            (F.col("id") % 50).alias("itemid"),
            (F.lit(base).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("id") % 500))
            .alias("charttime"),
            (F.col("id") % 97 + 1).cast("string").alias("value"),
            (F.col("id") % 97 + 1).cast("double").alias("valuenum"),
            F.lit("mg").alias("valueuom"), F.lit(None).cast("string").alias("flag"))
        expected = sorted(query(labs, stays).collect())
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = query(labs, stays)
        rows = sorted(df.collect())
        plan = df._jdf.queryExecution().executedPlan().toString().lower()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "skew=true" in plan
    assert rows == expected


@pytest.mark.parametrize("settings", [
    {"spark.sql.ansi.enabled": "false"},
    {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    {"spark.sql.shuffle.partitions": "1"},
])
def test_results_ignore_session_settings(spark, odd_tables, settings):
    import helpers
    from careline.queries import cohort as cohort_queries, extraction

    queries = [aggregates.hourly_measurements, extraction.stay_lab_events,
               cohort_queries.patient_static, report_queries.lab_events_quarantine,
               extraction.diagnosis_codes]
    expected = [helpers.rows_of_spark(q(spark, odd_tables)) for q in queries]
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = [helpers.rows_of_spark(q(spark, odd_tables)) for q in queries]
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    for q, a, b in zip(queries, got, expected):
        assert helpers.diff(a, b) is None, q.__name__
