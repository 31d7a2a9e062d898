"""Merkle proofs against a plain tree, over trees of many shapes and on odd rows."""

from __future__ import annotations

import plain
import pytest
from pyspark.sql import functions as F

from careline.llm import merkle, queries


@pytest.mark.parametrize("fanout, block_levels", [(2, 1), (3, 1), (8, 1), (2, 3)])
def test_shapes(spark, fanout, block_levels):
    sizes = {None: 1, "": 2, "a": 9, "b": 70, "ä": 27, "c": 64, "d": 33}
    rows = [(g, i * 7 % 101, f"{g}:{i}") for g, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "lang string, doc_id bigint, root string").withColumn("leaf", F.sha2("root", 256))
    got = merkle.prove(df, fanout=fanout, block_levels=block_levels).select(
        "lang", "doc_id", "subroot", "root", merkle.proof_text(F.col("proof")), merkle.fold(F.col("leaf"), F.col("proof"))).collect()
    leaves = {}
    for g, i, text in rows:
        leaves.setdefault(g, {})[i] = plain.sha(text)
    assert {tuple(r[:5]) for r in got} == plain.merkle_proofs(leaves, fanout)
    assert len(got) == len(rows) and all(r[5] == r.root for r in got)


def test_repeated_null_and_no_rows(spark):
    schema = "lang string, doc_id bigint, leaf string"
    rows = [("a", None, "x"), ("a", 1, "y"), ("a", 1, "y"), (None, None, "z"), (None, None, "z")]
    got = merkle.prove(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.lang or "", r.leaf) for r in got) == [("", "z"), ("", "z"), ("a", "x"), ("a", "y"), ("a", "y")]
    assert {r.subroot for r in got} == {plain.sha("zz"), plain.sha("xyy")}
    assert {r.root for r in got} == {plain.sha(plain.sha("zz") + plain.sha("xyy"))}
    assert merkle.prove(spark.createDataFrame([], schema)).count() == 0


def test_altered_documents_are_found(spark, small_tables):
    docs = [tuple(r) for r in queries.table(spark, small_tables, "documents").select(
        "doc_id", "source", "lang", "n_chars", "text").collect()]
    got = {tuple(r) for r in queries.dataset_proofs(spark, small_tables).collect()}
    assert got == plain.dataset_proofs(docs)
    assert {r[-1] for r in got} == {True, False}
