"""Incremental upkeep of stored tables as input arrives in batches.

A stored table lives in ``<table>/data`` as Parquet partitioned by one column
(a day for hourly tables, a key bucket for keyed tables).  Applying a batch:

1. build the new contents of the partitions the batch touches, from the stored
   rows of those partitions and the batch (never the whole table);
2. write them to ``<table>/_staging`` and note the batch as staged;
3. replace exactly those partitions in ``data`` (dynamic partition overwrite)
   and note the batch as committed.

The notes make replays safe: a committed batch is skipped, and a staged one is
finished from its staged rows, which already hold final values, before any other
batch is built.  So a batch applied again after a failure changes nothing, and one
that stopped halfway is not overtaken by the next.

Nothing grows with the number of batches: each one's staged rows replace those of
the one before, and the notes are two small files that hold runs of batch ids.

Nor does the memory of a task grow with a batch: rows are counted once they are stored, and
dealt to as many tasks as it takes.  Bytes would not tell, since stored rows compress well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was stored there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


#: Rows that one task sums up or sorts.
ROWS_PER_TASK = 250_000

#: False in rows that only stand for a partition.
PRESENT = "_present"


class BatchLog:
    """Which batches one stored table holds.

    Committed ids are kept as runs, so ids that count upwards take one row.  Versions of
    the notes go to two folders in turn, and the latest complete one counts: a stop while
    one is being written leaves the other.
    """

    SCHEMA = "version bigint, staged bigint, first bigint, last bigint, slot int"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.version = 0
        #: Batch whose staged rows are not known to be in the table yet.
        self.staged: int | None = None
        self.runs: list[tuple[int, int]] = []
        try:
            rows = spark.read.schema(self.SCHEMA).parquet(path).collect()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            rows = []
        if rows:
            self.version = max(r["version"] for r in rows)
            latest = [r for r in rows if r["version"] == self.version]
            self.staged = latest[0]["staged"]
            self.runs = sorted((r["first"], r["last"]) for r in latest if r["first"] is not None)

    def committed(self, batch_id: int) -> bool:
        return any(first <= batch_id <= last for first, last in self.runs)

    def stage(self, batch_id: int) -> None:
        """Note that the staged rows are those of ``batch_id``, complete."""
        self._write(batch_id, self.runs)

    def commit(self) -> None:
        """Note that the table holds the staged batch."""
        runs: list[tuple[int, int]] = []
        for first, last in sorted([*self.runs, (self.staged, self.staged)]):
            if runs and first <= runs[-1][1] + 1:
                runs[-1] = (runs[-1][0], max(last, runs[-1][1]))
            else:
                runs.append((first, last))
        self._write(None, runs)

    def _write(self, staged: int | None, runs: list[tuple[int, int]]) -> None:
        version = self.version + 1
        # Built in the JVM: no Python rows to ship for a few numbers.
        values = ", ".join(f"struct({a}L AS first, {b}L AS last)" for a, b in runs) or \
            "struct(CAST(NULL AS BIGINT) AS first, CAST(NULL AS BIGINT) AS last)"
        self.spark.range(1, numPartitions=1).select(
            F.lit(version).cast("bigint").alias("version"), F.lit(staged).cast("bigint").alias("staged"),
            F.expr(f"inline(array({values}))")).write.mode("overwrite").parquet(f"{self.path}/slot={version % 2}")
        self.version, self.staged, self.runs = version, staged, runs


def _tasks(stored: DataFrame) -> int:
    """How many tasks share stored rows.  Counting those reads no columns."""
    return stored.count() // ROWS_PER_TASK + 1


def apply_batch(spark: SparkSession, table_path: str, batch_id: int, partition_col: str,
                build: Callable[[DataFrame | None], DataFrame]) -> bool:
    """Apply one batch to the partitioned table at ``table_path``; False when already applied.

    ``build(current)`` receives the stored rows (None before the first batch) and
    returns the complete new contents of every partition the batch touches.
    """
    log = BatchLog(spark, f"{table_path}/_batches")
    if log.committed(batch_id):
        return False
    staging = f"{table_path}/_staging"

    def publish() -> None:
        # Ranges gather each partition's rows into few tasks (few files per partition), and
        # the hash splits an oversized one.
        rows = spark.read.parquet(staging)
        (rows.repartitionByRange(_tasks(rows), F.col(partition_col), F.xxhash64(*rows.columns)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).parquet(f"{table_path}/data"))
        log.commit()

    if log.staged is not None:
        halfway = log.staged
        publish()
        if halfway == batch_id:
            return True
    build(read_table(spark, table_path)).write.mode("overwrite").parquet(staging)
    log.stage(batch_id)
    publish()
    return True


def additive_merge(keys: list[str], measures: list[str], partition_col: str,
                   partials: DataFrame) -> Callable[[DataFrame | None], DataFrame]:
    """Builder for tables of additive measures (sums and counts) keyed by ``keys``.

    ``partials`` holds the batch's own values with their keys and ``partition_col``, a key in
    any number of rows; the stored rows of the touched partitions are added to them key by key.
    """
    def build(current: DataFrame | None) -> DataFrame:
        batch = partials.select(*keys, partition_col, *measures)
        if current is None:
            merged = batch
        else:
            touched = batch.select(partition_col).distinct()
            old = current.join(touched, partition_col, "left_semi").select(
                *keys, partition_col, *measures)
            merged = old.unionByName(batch)
        return merged.repartition(_tasks(merged), *keys).groupBy(*keys, partition_col) \
            .agg(*[F.sum(m).alias(m) for m in measures])

    return build


def add_batch(spark: SparkSession, table_path: str, batch_id: int, partition_col: str,
              keys: list[str], measures: list[str], rows: DataFrame) -> bool:
    """Add ``rows`` to a table of additive measures; False when the batch was already applied.

    The rows are stored in ``<table>/_arrived`` first, so they are computed once.
    """
    def build(current: DataFrame | None) -> DataFrame:
        arrived = f"{table_path}/_arrived"
        rows.write.mode("overwrite").parquet(arrived)
        return additive_merge(keys, measures, partition_col, spark.read.schema(rows.schema).parquet(arrived))(current)

    return apply_batch(spark, table_path, batch_id, partition_col, build)


def replace_by_key(key: list[str], partition_col: str, rows: DataFrame,
                   replaced_keys: DataFrame | None = None) -> Callable[[DataFrame | None], DataFrame]:
    """Builder for keyed tables: ``rows`` replace stored rows with the same key.

    ``replaced_keys`` (default: the keys of ``rows``) lists keys whose stored rows
    are dropped even when ``rows`` has no new version of them.  Each touched partition
    gets a row that only stands for it: replacing partitions skips those without rows, and
    one that lost its last row would keep it.
    """
    def build(current: DataFrame | None) -> DataFrame:
        new = rows.withColumn(PRESENT, F.lit(True))
        if current is None:
            return new
        drop = replaced_keys if replaced_keys is not None else rows.select(*key)
        touched = rows.select(partition_col).unionByName(
            current.join(drop, key, "left_semi").select(partition_col)).distinct()
        kept = (current.join(touched, partition_col, "left_semi")
                .join(drop.select(*key).distinct(), key, "left_anti"))
        return (kept.select(*rows.columns, F.lit(True).alias(PRESENT)).unionByName(new)
                .unionByName(touched.withColumn(PRESENT, F.lit(False)), allowMissingColumns=True))

    return build


def read_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The current contents of a stored incremental table (None before any batch)."""
    table = read_if_exists(spark, f"{table_path}/data")
    return table.where(PRESENT).drop(PRESENT) if table is not None and PRESENT in table.columns else table
