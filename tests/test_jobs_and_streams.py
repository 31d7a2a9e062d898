"""Jobs store their tables and survive reruns; streams and batch upkeep survive restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import helpers
from careline.operators import cleaning
from careline.plans import jobs, upkeep
from careline.queries import aggregates, cohort, extraction
from careline.queries.cleaning import per_item_rules
from careline.sources.tables import MissingColumnError, Tables
from careline.streaming import aggregates as stream_aggregates
from careline.streaming import ingest


def same_rows(a, b) -> None:
    result = helpers.diff(helpers.rows_of_spark(a), helpers.rows_of_spark(b))
    assert result is None, result


def test_chart_hourly_job_rerun_leaves_one_copy(spark, small_tables, scratch_dir):
    out = os.path.join(scratch_dir, "chart")
    first = jobs.chart_hourly_job(spark, small_tables, out).collect()
    again = jobs.chart_hourly_job(spark, small_tables, out)
    assert again.count() == len(first)
    same_rows(again, aggregates.hourly_measurements(spark, small_tables))
    same_rows(spark.read.parquet(f"{out}/stay_chart_events"),
              extraction.stay_chart_events(spark, small_tables))


def test_job_fails_on_missing_column(spark, small_tables, scratch_dir):
    tables = os.path.join(scratch_dir, "tables")
    os.makedirs(tables)
    for name in ("icustays", "d_items", "variable_ranges"):
        pq.write_table(pq.read_table(os.path.join(small_tables, f"{name}.parquet")),
                       os.path.join(tables, f"{name}.parquet"))
    chart = pq.read_table(os.path.join(small_tables, "chartevents.parquet")).drop(["valuenum"])
    pq.write_table(chart, os.path.join(tables, "chartevents.parquet"))
    with pytest.raises(MissingColumnError, match="valuenum"):
        jobs.chart_hourly_job(spark, tables, os.path.join(scratch_dir, "out"))


def test_vasopressor_csv_job_refuses_existing_folder(spark, small_tables, scratch_dir):
    out = os.path.join(scratch_dir, "vaso")
    first = jobs.vasopressor_csv_job(spark, small_tables, out)
    n = first.count()
    with pytest.raises(Exception):
        jobs.vasopressor_csv_job(spark, small_tables, out)
    again = jobs.vasopressor_csv_job(spark, small_tables, out, mode="overwrite")
    assert again.count() == n


def test_cohort_job_stores_static_table(spark, small_tables, scratch_dir):
    out = os.path.join(scratch_dir, "cohort")
    result = jobs.cohort_job(spark, small_tables, out)
    same_rows(result, cohort.cohort(spark, small_tables))
    same_rows(spark.read.parquet(f"{out}/patient_static"), cohort.patient_static(spark, small_tables))


def _landing(scratch_dir, tables_dir, name, parts, arrived=None):
    """Split a raw table into ``parts`` arrival files in a new landing folder.

    Only the first ``arrived`` files are written now; the returned function
    writes the rest.
    """
    landing = os.path.join(scratch_dir, f"landing-{name}")
    os.makedirs(landing)
    table = pq.read_table(os.path.join(tables_dir, f"{name}.parquet"))
    step = -(-table.num_rows // parts)

    def write(indices):
        for i in indices:
            pq.write_table(table.slice(i * step, step), os.path.join(landing, f"part-{i:03d}.parquet"))

    first = parts if arrived is None else arrived
    write(range(first))
    if arrived is None:
        return landing
    return landing, lambda: write(range(first, parts))


def test_chart_stream_restart_loses_and_repeats_nothing(spark, odd_tables, scratch_dir):
    # The first run sees two files, one per micro-batch; the rest arrive before the restart.
    landing, arrive_rest = _landing(scratch_dir, odd_tables, "chartevents", 4, arrived=2)
    icustays = Tables(spark, odd_tables)["icustays"]
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    ingest.chart_events_stream_ingest(spark, landing, icustays, out, ckpt, file_glob="*.parquet",
                                      max_files_per_trigger=1)
    arrive_rest()
    ingest.chart_events_stream_ingest(spark, landing, icustays, out, ckpt, file_glob="*.parquet",
                                      max_files_per_trigger=1)
    kept = ingest.read_ingested(spark, out, "stay_chart_events",
                                ["subject_id", "hadm_id", "icustay_id", "charttime", "itemid",
                                 "value", "valueuom"])
    same_rows(kept, extraction.stay_chart_events(spark, odd_tables))
    quarantined = ingest.read_ingested(spark, out, "chart_events_quarantine").count()
    assert kept.count() + quarantined == Tables(spark, odd_tables)["chartevents"].count()


def test_lab_stream_collapses_late_reposts(spark, odd_tables, scratch_dir):
    landing = _landing(scratch_dir, odd_tables, "labevents", 3)
    icustays = Tables(spark, odd_tables)["icustays"]
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    ingest.lab_events_stream_ingest(spark, landing, icustays, out, ckpt, file_glob="*.parquet",
                                    max_files_per_trigger=1)
    same_rows(ingest.read_ingested(spark, out, "stay_lab_events"),
              extraction.stay_lab_events(spark, odd_tables))


def test_hourly_stream_updates_late_hours(spark, odd_tables, scratch_dir):
    landing = _landing(scratch_dir, odd_tables, "chartevents", 3)
    t = Tables(spark, odd_tables)
    table, ckpt = os.path.join(scratch_dir, "hourly"), os.path.join(scratch_dir, "ckpt")
    stream_aggregates.hourly_measurements_stream(spark, landing, t["icustays"], per_item_rules(t),
                                                 table, ckpt, file_glob="*.parquet",
                                                 max_files_per_trigger=1)
    same_rows(upkeep.hourly_table(spark, table), aggregates.hourly_measurements(spark, odd_tables))


def test_replayed_batch_changes_nothing(spark, small_tables, scratch_dir):
    t = Tables(spark, small_tables)
    ranges = cleaning.item_ranges(t["d_items"], cleaning.range_rules(t["variable_ranges"]))
    ce = t["chartevents"]
    halves = [ce.where(F.col("row_id") % 2 == 0), ce.where(F.col("row_id") % 2 == 1)]
    table = os.path.join(scratch_dir, "hourly")
    assert upkeep.merge_hourly_batch(spark, table, halves[0], t["icustays"], ranges, 0)
    assert upkeep.merge_hourly_batch(spark, table, halves[1], t["icustays"], ranges, 1)
    assert not upkeep.merge_hourly_batch(spark, table, halves[1], t["icustays"], ranges, 1)
    same_rows(upkeep.hourly_table(spark, table), aggregates.hourly_measurements(spark, small_tables))


def test_features_from_derived_tables(spark, small_tables, scratch_dir):
    derived = os.path.join(scratch_dir, "derived")
    built = {r["table"]: r["rows"] for r in jobs.derived_tables_build(spark, small_tables, derived).collect()}
    assert built["patients_static"] == cohort.patient_static(spark, small_tables).count()
    rules = os.path.join(scratch_dir, "rules.csv")
    from careline.sources.files import write_csv
    write_csv(Tables(spark, small_tables)["variable_ranges"].coalesce(1), rules)
    out = os.path.join(scratch_dir, "features")
    table = jobs.features_from_derived_tables(spark, derived, out, rules)
    same_rows(table, aggregates.hourly_measurements(spark, small_tables))
    restricted = jobs.features_from_derived_tables(spark, derived, out + "2", rules,
                                                   restrict_to_cohort=True)
    same_rows(restricted, cohort.cohort_hourly_measurements(spark, small_tables))
    from careline import schemas
    from careline.sources.files import read_csv
    same_rows(read_csv(spark, f"{out}/hourly_drug_starts_csv", schemas.HOURLY_STARTS),
              aggregates.hourly_drug_starts(spark, small_tables))


@pytest.mark.parametrize("table,ingest_fn,batch_query,output", [
    ("labevents", ingest.lab_events_stream_ingest, extraction.stay_lab_events, "stay_lab_events"),
    ("noteevents", ingest.notes_stream_ingest, extraction.stay_notes, "stay_notes"),
])
def test_file_sink_streams_restart(spark, odd_tables, scratch_dir, table, ingest_fn, batch_query,
                                   output):
    # Two files arrive before the first run and two more before the restart.
    landing, arrive_rest = _landing(scratch_dir, odd_tables, table, 4, arrived=2)
    icustays = Tables(spark, odd_tables)["icustays"]
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    ingest_fn(spark, landing, icustays, out, ckpt, file_glob="*.parquet", max_files_per_trigger=1)
    arrive_rest()
    ingest_fn(spark, landing, icustays, out, ckpt, file_glob="*.parquet", max_files_per_trigger=1)
    same_rows(ingest.read_ingested(spark, out, output), batch_query(spark, odd_tables))


def test_start_count_stream_restart(spark, odd_tables, scratch_dir):
    landing, arrive_rest = _landing(scratch_dir, odd_tables, "drug_durations", 3, arrived=1)
    icustays = Tables(spark, odd_tables)["icustays"]
    table, ckpt = os.path.join(scratch_dir, "starts"), os.path.join(scratch_dir, "ckpt")
    stream_aggregates.hourly_starts_stream(spark, landing, icustays, table, ckpt,
                                           file_glob="*.parquet", max_files_per_trigger=1)
    arrive_rest()
    stream_aggregates.hourly_starts_stream(spark, landing, icustays, table, ckpt,
                                           file_glob="*.parquet", max_files_per_trigger=1)
    same_rows(upkeep.starts_table(spark, table), aggregates.hourly_drug_starts(spark, odd_tables))


def test_lab_hourly_stream_counts_reposts_once(spark, odd_tables, scratch_dir):
    # Results arrive over three files and a restart; reposts must not be counted twice.
    landing, arrive_rest = _landing(scratch_dir, odd_tables, "labevents", 3, arrived=1)
    icustays = Tables(spark, odd_tables)["icustays"]
    table, ckpt = os.path.join(scratch_dir, "hourly"), os.path.join(scratch_dir, "ckpt")
    stream_aggregates.hourly_lab_measurements_stream(spark, landing, icustays, table, ckpt,
                                                     file_glob="*.parquet", max_files_per_trigger=1)
    arrive_rest()
    stream_aggregates.hourly_lab_measurements_stream(spark, landing, icustays, table, ckpt,
                                                     file_glob="*.parquet", max_files_per_trigger=1)
    same_rows(upkeep.hourly_table(spark, table), aggregates.hourly_lab_measurements(spark, odd_tables))


def test_static_upsert_patients_before_their_stays(spark, small_tables, scratch_dir):
    t = Tables(spark, small_tables)
    store = os.path.join(scratch_dir, "static")
    none_adm = t["admissions"].where(F.lit(False))
    none_stays = t["icustays"].where(F.lit(False))
    upkeep.upsert_static_batch(spark, store, t["patients"], none_adm, none_stays, 0)
    upkeep.upsert_static_batch(spark, store, t["patients"].where(F.lit(False)), t["admissions"],
                               t["icustays"], 1)
    same_rows(upkeep.static_table(spark, store), cohort.patient_static(spark, small_tables))


def test_queries_accept_a_folder_layout(spark, small_tables, scratch_dir):
    from careline.queries import jobs as job_queries
    from careline.queries import streams

    folder = os.path.join(scratch_dir, "icu")
    source = Tables(spark, small_tables)
    for name in ("chartevents", "icustays", "d_items", "variable_ranges"):
        source[name].write.parquet(os.path.join(folder, name))
    tables = Tables(spark, folder, pattern="{name}")
    same_rows(extraction.stay_chart_events(spark, tables),
              extraction.stay_chart_events(spark, small_tables))
    same_rows(streams.chart_events_stream_ingest(spark, tables),
              extraction.stay_chart_events(spark, small_tables))
    same_rows(job_queries.chart_hourly_job(spark, tables),
              aggregates.hourly_measurements(spark, small_tables))
