"""Streaming ingest and streaming aggregates as queries.

Each function streams one raw table file from the table folder to completion
(all files available now), storing its output and checkpoint in a new run
folder under the session's storage root, and returns the resulting table.
The results equal the batch queries of the same name without ``_stream``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careline.operators import extract
from careline.plans import upkeep
from careline.queries.aggregates import (
    HOURLY_DRUG_STARTS_SQL,
    HOURLY_LAB_MEASUREMENTS_SQL,
    HOURLY_MEASUREMENTS_SQL,
    HOURLY_VENTILATION_STARTS_SQL,
)
from careline.queries.cleaning import per_item_rules
from careline.queries.extraction import STAY_CHART_EVENTS_SQL, STAY_LAB_EVENTS_SQL, STAY_NOTES_SQL
from careline.sources.files import new_run_dir
from careline.sources.tables import Tables, as_tables
from careline.streaming import aggregates, ingest


def _source(t: Tables, name: str) -> str:
    """A path that streams table ``name``, whether it is one file or a folder of part files.

    A stream takes a single file only as the match of a pattern, so the last letter
    becomes one.
    """
    path = t.path(name).rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def chart_events_stream_ingest(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Chart events streamed into the stay chart events table (rejects quarantined)."""
    run = new_run_dir(spark, "chart_events_stream_ingest")
    t = as_tables(spark, tables_dir)
    source = _source(t, "chartevents")
    ingest.chart_events_stream_ingest(spark, source, t["icustays"], f"{run}/tables",
                                      f"{run}/checkpoint")
    return ingest.read_ingested(spark, f"{run}/tables", "stay_chart_events", extract.EVENT_COLUMNS)


CHART_EVENTS_STREAM_INGEST_SQL = STAY_CHART_EVENTS_SQL


def lab_events_stream_ingest(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Lab results streamed into the stay lab events table without repeats."""
    run = new_run_dir(spark, "lab_events_stream_ingest")
    t = as_tables(spark, tables_dir)
    source = _source(t, "labevents")
    ingest.lab_events_stream_ingest(spark, source, t["icustays"], f"{run}/tables",
                                    f"{run}/checkpoint")
    return ingest.read_ingested(spark, f"{run}/tables", "stay_lab_events", extract.EVENT_COLUMNS)


LAB_EVENTS_STREAM_INGEST_SQL = STAY_LAB_EVENTS_SQL


def notes_stream_ingest(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Notes streamed and attached to ICU stays."""
    run = new_run_dir(spark, "notes_stream_ingest")
    t = as_tables(spark, tables_dir)
    source = _source(t, "noteevents")
    ingest.notes_stream_ingest(spark, source, t["icustays"], f"{run}/tables",
                               f"{run}/checkpoint")
    return ingest.read_ingested(spark, f"{run}/tables", "stay_notes",
                                schema=extract.stay_notes(t["noteevents"], t["icustays"]).schema)


NOTES_STREAM_INGEST_SQL = STAY_NOTES_SQL


def hourly_measurements_stream(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Hourly cleaned measurements maintained from a chart event stream."""
    run = new_run_dir(spark, "hourly_measurements_stream")
    t = as_tables(spark, tables_dir)
    source = _source(t, "chartevents")
    aggregates.hourly_measurements_stream(spark, source, t["icustays"], per_item_rules(t),
                                          f"{run}/hourly", f"{run}/checkpoint")
    return upkeep.hourly_table(spark, f"{run}/hourly")


HOURLY_MEASUREMENTS_STREAM_SQL = HOURLY_MEASUREMENTS_SQL


def hourly_drug_starts_stream(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Hourly vasopressor start counts maintained from a stream of drug episodes."""
    run = new_run_dir(spark, "hourly_drug_starts_stream")
    t = as_tables(spark, tables_dir)
    source = _source(t, "drug_durations")
    aggregates.hourly_starts_stream(spark, source, t["icustays"], f"{run}/starts",
                                    f"{run}/checkpoint", "vasonum", "vasopressor")
    return upkeep.starts_table(spark, f"{run}/starts")


HOURLY_DRUG_STARTS_STREAM_SQL = HOURLY_DRUG_STARTS_SQL


def hourly_ventilation_starts_stream(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Hourly ventilation start counts maintained from a stream of ventilation episodes."""
    run = new_run_dir(spark, "hourly_ventilation_starts_stream")
    t = as_tables(spark, tables_dir)
    source = _source(t, "ventilation_durations")
    aggregates.hourly_starts_stream(spark, source, t["icustays"], f"{run}/starts",
                                    f"{run}/checkpoint", "ventnum", None)
    return upkeep.starts_table(spark, f"{run}/starts")


HOURLY_VENTILATION_STARTS_STREAM_SQL = HOURLY_VENTILATION_STARTS_SQL


def hourly_lab_measurements_stream(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Hourly lab aggregates maintained from a lab result stream, repeats removed first."""
    run = new_run_dir(spark, "hourly_lab_measurements_stream")
    t = as_tables(spark, tables_dir)
    source = _source(t, "labevents")
    aggregates.hourly_lab_measurements_stream(spark, source, t["icustays"], f"{run}/hourly",
                                              f"{run}/checkpoint")
    return upkeep.hourly_table(spark, f"{run}/hourly")


HOURLY_LAB_MEASUREMENTS_STREAM_SQL = HOURLY_LAB_MEASUREMENTS_SQL
