"""Hourly aggregates maintained from streams of raw rows.

Each micro-batch is folded into a stored table by the batch-logged additive
upsert of :mod:`careline.plans.upkeep`, which keeps the aggregate state in the
table rather than in the streaming state store.  There is no lateness cutoff:
a row arriving days after its hour updates that hour.  The micro-batch id is
the batch id of the upsert, so a micro-batch replayed after a restart is
recognised and skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from careline import schemas
from careline.plans import upkeep
from careline.streaming.ingest import file_stream, run_available, unique_stay_labs


def hourly_measurements_stream(spark: SparkSession, source_dir: str, icustays: DataFrame,
                               ranges: DataFrame, table_path: str, checkpoint: str,
                               file_glob: str | None = None,
                               max_files_per_trigger: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Maintain the hourly cleaned measurement table at ``table_path`` from a chart event stream."""
    stream = file_stream(spark, source_dir, schemas.CHARTEVENTS, file_glob, max_files_per_trigger)

    def fold(batch: DataFrame, batch_id: int) -> None:
        upkeep.merge_hourly_batch(spark, table_path, batch, icustays, ranges, batch_id)

    return run_available(spark, stream.writeStream.foreachBatch(fold), checkpoint, table_path, available_now)


def hourly_starts_stream(spark: SparkSession, source_dir: str, icustays: DataFrame,
                         table_path: str, checkpoint: str, number_col: str = "vasonum",
                         drug: str | None = "vasopressor", file_glob: str | None = None,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Maintain hourly start counts at ``table_path`` from a stream of treatment episodes.

    For the drug table pass ``drug`` (the series to count) and ``number_col="vasonum"``;
    for ventilation pass ``drug=None`` and ``number_col="ventnum"``.
    """
    schema = schemas.DRUG_DURATIONS if drug is not None else schemas.VENTILATION_DURATIONS
    stream = file_stream(spark, source_dir, schema, file_glob, max_files_per_trigger)
    if drug is not None:
        stream = stream.where(F.col("drug") == drug)

    def fold(batch: DataFrame, batch_id: int) -> None:
        upkeep.merge_starts_batch(spark, table_path, batch, icustays, number_col, batch_id)

    return run_available(spark, stream.writeStream.foreachBatch(fold), checkpoint, table_path, available_now)


def hourly_lab_measurements_stream(spark: SparkSession, source_dir: str, icustays: DataFrame,
                                   table_path: str, checkpoint: str,
                                   file_glob: str | None = None,
                                   max_files_per_trigger: int | None = None,
                                   available_now: bool = True) -> StreamingQuery:
    """Maintain the hourly lab table at ``table_path`` from a lab result stream.

    Repeats are removed across the whole stream before they are counted (a
    result reposted much later is not counted again); each micro-batch's
    distinct new results are then added to the stored hours.
    """
    stream = file_stream(spark, source_dir, schemas.LABEVENTS, file_glob, max_files_per_trigger)

    def fold(batch: DataFrame, batch_id: int) -> None:
        upkeep.merge_events_batch(spark, table_path, batch, batch_id)

    writer = unique_stay_labs(stream, icustays).writeStream.foreachBatch(fold)
    return run_available(spark, writer, checkpoint, table_path, available_now)
