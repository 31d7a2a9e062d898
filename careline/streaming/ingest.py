"""Structured Streaming ingest of raw event files into stay-scoped tables.

Raw rows arrive as Parquet files in a landing folder and are read as a file
stream with a declared schema; the stay table is a static DataFrame joined to
each micro-batch.  Every sink is exactly-once across restarts:

* chart events use ``foreachBatch`` and write each micro-batch to its own
  ``batch_id=<n>`` folder (kept rows and quarantined rows side by side), so a
  replayed batch replaces its own output instead of adding to it;
* lab results and notes use the Parquet file sink, whose commit log under the
  checkpoint records exactly which files belong to the table.

Lab results are de-duplicated across the whole stream with streaming state
(no watermark), so a result reposted long after its first posting still
collapses with it.  The state holds one key per distinct result; use the
RocksDB state store provider for large streams.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from careline import schemas
from careline.functions.values import METRIC_RULES, UnitRule, convert_units
from careline.operators import extract, quarantine

#: Columns of ingested chart and lab events.
EVENTS = ("subject_id bigint, hadm_id bigint, icustay_id bigint, charttime timestamp_ntz, itemid bigint, "
          "value double, valueuom string")
LAB_KEYS = ["subject_id", "hadm_id", "icustay_id", "charttime", "itemid", "valueuom", "value_text"]


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``source_dir`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def run_available(spark: SparkSession, writer, checkpoint: str, target: str,
                  available_now: bool = True) -> StreamingQuery:
    """Start a stream on all data available now and wait for it, or start it continuously.

    Micro-batches are numbered within a checkpoint.  A new checkpoint would begin at zero
    again, and the batches already in ``target`` would pass for its own, so a new one needs
    a new target.
    """
    if _holds_files(spark, target) and not _holds_files(spark, f"{checkpoint}/metadata"):
        raise ValueError(f"{target} was filled by a stream with another checkpoint than {checkpoint}; "
                         "go on with that checkpoint, or choose a new target")
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def _holds_files(spark: SparkSession, path: str) -> bool:
    try:
        return bool(spark.read.option("recursiveFileLookup", "true").format("binaryFile").load(path).inputFiles())
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def chart_events_stream_ingest(spark: SparkSession, source_dir: str, icustays: DataFrame,
                               out_dir: str, checkpoint: str, file_glob: str | None = None,
                               max_files_per_trigger: int | None = None,
                               rules: tuple[UnitRule, ...] = METRIC_RULES,
                               available_now: bool = True) -> StreamingQuery:
    """Stream chart rows into ``<out>/stay_chart_events`` and ``<out>/chart_events_quarantine``.

    Each micro-batch is classified against the stays once: kept rows are
    converted to metric units, rejected rows get the first failing reason.
    Arrival order and lateness drop nothing; there is no watermark.
    """
    stream = file_stream(spark, source_dir, schemas.CHARTEVENTS, file_glob, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = quarantine.classify_chart_rows(batch, icustays).persist()
        kept = classified.where(F.col("reason").isNull()).select(
            "subject_id", F.col("stay_hadm_id").alias("hadm_id"), "icustay_id", "charttime",
            "itemid", "value", "valueuom",
        )
        convert_units(kept, rules=rules).write.mode("overwrite").parquet(
            f"{out_dir}/stay_chart_events/batch_id={batch_id}")
        classified.where(F.col("reason").isNotNull()).select("row_id", "reason").write \
            .mode("overwrite").parquet(f"{out_dir}/chart_events_quarantine/batch_id={batch_id}")
        classified.unpersist()

    return run_available(spark, stream.writeStream.foreachBatch(write_batch), checkpoint,
                         f"{out_dir}/stay_chart_events", available_now)


def lab_events_stream_ingest(spark: SparkSession, source_dir: str, icustays: DataFrame,
                             out_dir: str, checkpoint: str, file_glob: str | None = None,
                             max_files_per_trigger: int | None = None,
                             lookback: str = extract.LAB_LOOKBACK,
                             rules: tuple[UnitRule, ...] = METRIC_RULES,
                             available_now: bool = True) -> StreamingQuery:
    """Stream lab rows into ``<out>/stay_lab_events``, without repeats across the whole stream."""
    stream = file_stream(spark, source_dir, schemas.LABEVENTS, file_glob, max_files_per_trigger)
    writer = unique_stay_labs(stream, icustays, lookback, rules).writeStream.format("parquet") \
        .outputMode("append").option("path", f"{out_dir}/stay_lab_events")
    return run_available(spark, writer, checkpoint, f"{out_dir}/stay_lab_events", available_now)


def unique_stay_labs(labs: DataFrame, icustays: DataFrame, lookback: str = extract.LAB_LOOKBACK,
                     rules: tuple[UnitRule, ...] = METRIC_RULES) -> DataFrame:
    """Stay lab events of a lab stream, each distinct result emitted once over the whole stream.

    The stream joins the static stays per micro-batch; repeats are removed with
    streaming state keyed by the result's identity (no watermark).
    """
    positive = labs.where(extract.positive_number(F.col("valuenum")))
    st = icustays.select("subject_id", "hadm_id", "icustay_id", "intime", "outtime")
    joined = positive.join(
        st,
        (positive["hadm_id"] == st["hadm_id"])
        & positive["charttime"].between(st["intime"] - F.expr(f"INTERVAL {lookback}"), st["outtime"]),
        "inner",
    ).select(st["subject_id"], st["hadm_id"], st["icustay_id"], positive["charttime"],
             positive["itemid"], positive["value"], positive["valueuom"])
    rows = convert_units(joined, rules=rules, text_key="value_text")
    return rows.dropDuplicates(LAB_KEYS).select(*extract.EVENT_COLUMNS)


def notes_stream_ingest(spark: SparkSession, source_dir: str, icustays: DataFrame, out_dir: str,
                        checkpoint: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Stream notes into ``<out>/stay_notes``, attached to the stays of their admission."""
    stream = file_stream(spark, source_dir, schemas.NOTEEVENTS, file_glob, max_files_per_trigger)
    writer = extract.stay_notes(stream, icustays).writeStream.format("parquet") \
        .outputMode("append").option("path", f"{out_dir}/stay_notes")
    return run_available(spark, writer, checkpoint, f"{out_dir}/stay_notes", available_now)


def read_ingested(spark: SparkSession, out_dir: str, table: str, columns: list[str] | None = None,
                  schema: str | T.StructType = EVENTS) -> DataFrame:
    """An ingested table, without the micro-batch folder column.

    ``schema`` is what an empty table gets: when no row was kept there may be no file.
    """
    if not _holds_files(spark, f"{out_dir}/{table}"):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(f"{out_dir}/{table}").drop("batch_id")
    return df.select(*columns) if columns else df
