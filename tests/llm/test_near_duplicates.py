"""Near copies among repeated rows and clashing ids."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from careline.llm import near_duplicates


def test_repeated_rows_and_clashing_ids(spark):
    text = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    docs = [(1, text("a", 30)), (2, text("b", 30)), (2, text("b", 30)),
            # The longer text is a copy of document 1, the shorter one is found nowhere else.
            (3, text("a", 31)), (3, text("c", 20)), (None, text("a", 30)), (None, text("a", 30))]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(docs, "doc_id bigint, text string"))
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([docs[0], docs[1], docs[4], *docs[5:]], key=str)


@pytest.fixture()
def shuffled_joins(spark):
    """No table is small enough to be sent to all tasks unless the code asks for it."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def shuffle_files(spark) -> dict[str, int]:
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {str(f): f.stat().st_size for folder in folders for f in Path(folder.getPath()).rglob("shuffle_*.data")}


def test_texts_without_near_copies_are_not_shuffled(spark, scratch_dir, shuffled_joins):
    made = random.Random(3)
    texts = [" ".join(f"{made.getrandbits(64):x}" for _ in range(1500)) for _ in range(200)]
    docs = [*enumerate(texts), (200, texts[7] + " end"), (201, texts[8]), (9, texts[9]), (None, texts[10])]
    spark.createDataFrame(docs, "doc_id bigint, text string").write.parquet(f"{scratch_dir}/docs")
    before = shuffle_files(spark)
    kept = near_duplicates.drop_near_duplicates(spark.read.parquet(f"{scratch_dir}/docs")).collect()
    written = sum(size for name, size in shuffle_files(spark).items() if name not in before)
    assert sorted(map(tuple, kept), key=str) == sorted([*enumerate(texts), docs[-1]], key=str)
    assert written < sum(map(len, texts)) / 2


def test_guess_misses_no_wanted_id(spark):
    ids = spark.range(-5000, 5000).selectExpr("if(id = 0, null, id * 7919) id")
    wanted = ids.where("id % 3 = 0")
    got = {r.id: r.wanted for r in near_duplicates.guess_wanted(ids, "id", wanted, "wanted").collect()}
    assert all(got[i] for i in got if i is not None and i % 3 == 0)
    assert sum(got.values()) < 3400 and got[None] is False
