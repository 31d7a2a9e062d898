"""Streams over folders, new checkpoints, empty results, and changes that the stored tables must follow."""

from __future__ import annotations

import random

import pytest
from helpers import diff, rows_of_spark
from pyspark.sql import functions as F

from careline.functions.times import whole_hours, whole_years
from careline.operators import cohort, reports
from careline.plans import upkeep
from careline.queries import aggregates, extraction, streams
from careline.sources.tables import Tables, read_table

STREAMED = {
    "chart_events_stream_ingest": extraction.stay_chart_events,
    "lab_events_stream_ingest": extraction.stay_lab_events,
    "notes_stream_ingest": extraction.stay_notes,
    "hourly_measurements_stream": aggregates.hourly_measurements,
    "hourly_drug_starts_stream": aggregates.hourly_drug_starts,
    "hourly_ventilation_starts_stream": aggregates.hourly_ventilation_starts,
    "hourly_lab_measurements_stream": aggregates.hourly_lab_measurements,
}
EVENTS = ("chartevents", "labevents", "noteevents", "drug_durations", "ventilation_durations")
OTHERS = ("patients", "admissions", "icustays", "d_items", "variable_ranges")


@pytest.fixture(scope="module")
def folders(spark, small_tables, tmp_path_factory):
    """The small tables with events as folders of three part files, and the same without any stay."""
    full, empty = (str(tmp_path_factory.mktemp(n)) for n in ("parts", "no-stays"))
    for name in (*EVENTS, *OTHERS):
        df = spark.read.parquet(f"{small_tables}/{name}.parquet")
        df.repartition(3 if name in EVENTS else 1).write.parquet(f"{full}/{name}.parquet")
        df.where(F.lit(name != "icustays")).write.parquet(f"{empty}/{name}.parquet")
    return full, empty


def difference(got, want):
    return diff(rows_of_spark(got), rows_of_spark(want))


@pytest.mark.parametrize("name", STREAMED)
def test_streams_read_folders(spark, folders, name):
    full, empty = folders
    want = STREAMED[name](spark, full)
    got = getattr(streams, name)(spark, full)
    assert difference(got, want) is None and not want.isEmpty()
    nothing = getattr(streams, name)(spark, empty)
    assert nothing.count() == 0 and nothing.columns == want.columns


def test_new_checkpoint_needs_a_new_table(spark, folders, scratch_dir):
    from careline.streaming.aggregates import hourly_starts_stream

    t = Tables(spark, folders[0])
    start = lambda checkpoint: hourly_starts_stream(
        spark, t.path("ventilation_durations"), t["icustays"], f"{scratch_dir}/starts", f"{scratch_dir}/{checkpoint}", "ventnum", None)
    start("first")
    start("first")
    with pytest.raises(ValueError, match="another checkpoint"):
        start("second")
    assert difference(upkeep.starts_table(spark, f"{scratch_dir}/starts"),
                      aggregates.hourly_ventilation_starts(spark, folders[0])) is None


def test_static_table_follows_moved_stays(spark, small_tables, scratch_dir):
    """Stays that change their subject, one bucket per subject, so that buckets run empty."""
    t = Tables(spark, small_tables)
    pat, adm, stays = t["patients"], t["admissions"], t["icustays"]
    first = [r.subject_id for r in stays.select("subject_id").distinct().orderBy("subject_id").limit(6).collect()]
    pat, adm, stays = (df.where(F.col("subject_id").isin(first)) for df in (pat, adm, stays))
    upkeep.upsert_static_batch(spark, scratch_dir, pat, adm, stays, 0, buckets=10_000)
    moved = stays.where(F.col("subject_id") == first[0]).withColumn("subject_id", F.lit(first[1]).cast("bigint"))
    upkeep.upsert_static_batch(spark, scratch_dir, pat.where("false"), adm.where("false"), moved, 1, buckets=10_000)
    now = stays.where(F.col("subject_id") != first[0]).unionByName(moved)
    assert difference(upkeep.static_table(spark, scratch_dir), cohort.patient_static(now, adm, pat)) is None


def test_times_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("""SELECT timestamp_ntz'2130-03-12 02:30:00' a, timestamp_ntz'2130-03-12 14:00:00' b,
                                  timestamp_ntz'2100-03-12 14:00:01' c""")
        got = row.select(whole_hours(F.col("a"), F.col("b")), whole_hours(F.col("b"), F.col("a")),
                         whole_years(F.col("c"), F.col("b"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(got) == (11, -11, 29)


def test_unreadable_text_becomes_null(spark, scratch_dir):
    spark.createDataFrame([(1, "unknown"), (2, "2130-01-01 00:00:00")], "icustay_id bigint, intime string") \
        .write.parquet(f"{scratch_dir}/stays")
    from careline import schemas

    df = read_table(spark, f"{scratch_dir}/stays", schemas.RAW_TABLES["icustays"], required=["icustay_id"])
    assert {r.icustay_id: r.intime is None for r in df.collect()} == {1: True, 2: False}


def test_distinct_patients_of_rare_items(spark):
    rng = random.Random(3)
    rows = [(item, rng.randrange(10**9)) for item in range(2_000) for _ in range(5 + item % 36)]
    exact = {}
    for item, subject in rows:
        exact.setdefault(item, set()).add(subject)
    got = reports.distinct_patients_per_item(spark.createDataFrame(rows, "itemid bigint, subject_id bigint"))
    assert all(abs(r.patients - len(exact[r.itemid])) <= 0.05 * len(exact[r.itemid]) for r in got.collect())
