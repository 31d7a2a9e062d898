"""Archives whose shards fill more than one file."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from careline.llm import warc


def test_a_shard_rolls_over_several_files(spark, scratch_dir):
    noise = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(1500)), lambda k: F.sha2(F.concat_ws("-", "id", k), 256)), "")
    pages = spark.range(300).select(F.col("id").alias("key"), F.lit("http://example.org/").alias("url"), noise.alias("payload"))
    folder = f"{scratch_dir}/archives"
    with open(warc.write_archives(pages, folder, file_bytes=8 << 20)) as lines:
        files = [json.loads(line) for line in lines]
    assert [f["name"] for f in files] == [f"part-000000-{k:04d}.warc.gz" for k in range(len(files))]
    assert len(files) > 1 and sum(f["records"] for f in files) == 300
    assert sorted(r.key for r in warc.read_archives(spark, folder).collect()) == list(range(300))


def test_repeated_rows_fill_several_shards(spark, scratch_dir):
    """One key in many rows: no cut can part them, and none is lost."""
    rows = spark.range(3000).selectExpr("7L AS key", "'u' AS url", "repeat('same page ', 20) AS payload")
    warc.write_archives(rows, f"{scratch_dir}/archives", shard_bytes=1 << 12)
    got = warc.read_archives(spark, f"{scratch_dir}/archives")
    assert got.groupBy("key", "record_type").count().collect() == [(7, "response", 3000)]


def test_folders_without_reachable_storage_are_refused(spark):
    assert warc.store_path(spark, "/some/folder") == "file:///some/folder"
    with pytest.raises(ValueError, match="http storage"):
        warc.write_archives(spark.createDataFrame([], "key bigint, url string, payload string"), "http://example.org/out")
