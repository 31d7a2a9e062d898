"""Stored tables under many small batches, replays, and stops between staging and commit."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from careline.plans import incremental
from careline.plans.incremental import BatchLog, additive_merge, apply_batch, read_table


def add(spark, path, batch_id, key, n=1):
    rows = spark.range(1).select(F.lit(key).alias("k"), F.lit(key % 2).alias("part"), F.lit(n).cast("bigint").alias("n"))
    return apply_batch(spark, path, batch_id, "part", additive_merge(["k"], ["n"], "part", rows))


def contents(spark, path):
    return {r["k"]: r["n"] for r in read_table(spark, path).collect()}


def test_files_stay_few_over_many_batches(spark, scratch_dir):
    path, sizes = f"{scratch_dir}/t", []
    for i in range(12):
        assert add(spark, path, i, i % 3)
        sizes.append(sum(1 for f in Path(path).rglob("*.parquet")))
    assert contents(spark, path) == {0: 4, 1: 4, 2: 4}
    assert max(sizes[3:]) <= sizes[3] + 1
    assert BatchLog(spark, f"{path}/_batches").runs == [(0, 11)]
    assert not any(add(spark, path, i, 0) for i in (0, 5, 11))
    assert contents(spark, path) == {0: 4, 1: 4, 2: 4}


def test_ids_out_of_order(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    for i in (7, 3, 5, 4):
        assert add(spark, path, i, 1)
    assert BatchLog(spark, f"{path}/_batches").runs == [(3, 5), (7, 7)]
    assert add(spark, path, 6, 1) and not add(spark, path, 4, 1)
    assert contents(spark, path) == {1: 5}


@pytest.mark.parametrize("next_batch", [1, 2])
def test_stop_after_staging(spark, scratch_dir, monkeypatch, next_batch):
    """A batch that stopped before its rows were published is finished first, whichever comes next."""
    path = f"{scratch_dir}/t"
    add(spark, path, 0, 1)

    def stop(log, batch_id, stage=BatchLog.stage):
        stage(log, batch_id)
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(incremental.BatchLog, "stage", stop)
        with pytest.raises(KeyboardInterrupt):
            add(spark, path, 1, 1, 10)
    assert contents(spark, path) == {1: 1}
    assert add(spark, path, next_batch, 1, 10 if next_batch == 1 else 100)
    assert contents(spark, path) == {1: 11 if next_batch == 1 else 111}
    assert not add(spark, path, 1, 1, 10)


def test_large_batches_are_dealt_to_more_tasks(spark, scratch_dir, monkeypatch):
    """No task sums up or writes much more than its share, though all rows belong to one partition."""
    monkeypatch.setattr(incremental, "ROWS_PER_TASK", 500)
    rows = spark.range(4000).select((F.col("id") % 2000).alias("k"), F.lit(0).alias("part"), F.lit(1).cast("bigint").alias("n"))
    for batch_id in range(2):
        assert incremental.add_batch(spark, f"{scratch_dir}/t", batch_id, "part", ["k"], ["n"], rows)
        assert contents(spark, f"{scratch_dir}/t") == dict.fromkeys(range(2000), 2 * batch_id + 2)
        for folder in ("_staging", "data/part=0"):
            stored = spark.read.parquet(*map(str, Path(f"{scratch_dir}/t/{folder}").glob("*.parquet")))
            sizes = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
            assert len(sizes) >= 4 and max(sizes) < 1000
