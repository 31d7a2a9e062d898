"""Sinks: CSV export with an exact read-back, and stored Parquet tables.

Stored tables live under the shared folder the cluster names in
``spark.checkpoint.dir``; they also cut long lineages, so a job that reads a
stored table back does not recompute it and survives the loss of executors.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger("careline")

# CSV layout: a header row, RFC 4180 quoting (a quote inside text is doubled),
# timestamps with all six fractional digits, and texts kept exactly as they are
# (no trimming).  Nulls are written as empty unquoted fields and empty strings
# as "" so the two stay apart on read.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Reading maps an empty unquoted field to null through a token that never occurs
# as a whole field, so a quoted "" comes back as an empty string.
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": "true", "mode": "FAILFAST",
                    "nullValue": "\u0000", "emptyValue": ""}

SAVE_MODES = ("errorifexists", "error", "overwrite")


_NESTED = (T.ArrayType, T.StructType, T.MapType)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a CSV folder with a header row.

    With the default mode the write fails, writing nothing, when ``path``
    exists; ``mode="overwrite"`` replaces the folder.  Array, struct and map
    columns, which CSV cannot hold, are written as JSON text.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {SAVE_MODES}")
    cols = [F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, _NESTED)
            else F.col(f.name) for f in df.schema.fields]
    df.select(*cols).write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with the declared column types.

    Nested columns are read as JSON text and parsed back to their declared type.
    """
    nested = {f.name for f in schema.fields if isinstance(f.dataType, _NESTED)}
    if not nested:
        return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    text_schema = T.StructType([
        T.StructField(f.name, T.StringType(), True) if f.name in nested else f
        for f in schema.fields
    ])
    df = spark.read.schema(text_schema).options(**CSV_READ_OPTIONS).csv(path)
    return df.select(*[F.from_json(F.col(f.name), f.dataType).alias(f.name) if f.name in nested
                       else F.col(f.name) for f in schema.fields])


def export_csv(df: DataFrame, path: str, schema: T.StructType,
               mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as CSV and return what reads back from the folder."""
    write_csv(df.select(*[f.name for f in schema.fields]), path, mode)
    return read_csv(df.sparkSession, path, schema)


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables: the cluster's ``spark.checkpoint.dir``.

    Without that setting it is the session's checkpoint folder, if it has one.  A local
    session with neither uses its warehouse folder.  Elsewhere that could be a folder which
    only one machine sees, so a session on a cluster must name a shared one.
    """
    context = spark.sparkContext
    named = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if named:
        return named.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/careline"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, for one run of ``job`` under the storage root."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{storage_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def store_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the stored table, read back.

    The write commits atomically per job (Spark's file commit protocol), so a
    rerun after a stop with ``mode="overwrite"`` leaves one complete copy.
    Reading back the stored files cuts the lineage: later steps start from the
    files, not from a recomputation.  The stored row count is observed during
    the write (no extra job) and logged on the ``careline`` logger.
    """
    counted = Observation(f"stored_rows_{uuid.uuid4().hex}")
    writer = df.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    log.info("stored %s rows at %s", counted.get.get("rows"), path)
    reader = df.sparkSession.read
    if partition_by:
        return reader.parquet(path).select(*df.columns)
    return reader.schema(df.schema).parquet(path)
