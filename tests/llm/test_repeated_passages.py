"""Repeated passages against a plain version, and the suffix sort against sorting."""

from __future__ import annotations

import random

import numpy as np
import plain
import pyarrow as pa
from pyspark.sql import functions as F

from careline.llm import queries, repeated_passages as passages
from careline.llm.repeated_passages import remove_repeats
from careline.llm.suffixes import suffix_array
from careline.llm.words import blocks

SCHEMA = "doc_id bigint, text string, kept string"


def digest(df):
    return {r.doc_id: (r.n_bytes, sum(x.end - x.start for x in r.removed), len(r.removed), plain.sha(bytes(r.kept)))
            for r in df.collect()}


def test_suffix_array():
    rng = random.Random(1)
    for _ in range(500):
        symbols = [rng.randint(1, rng.choice([1, 2, 4])) for _ in range(rng.randint(0, 40))] + [0]
        assert suffix_array(np.array(symbols)).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_whole_table(spark, small_tables):
    docs = [tuple(r) for r in queries.table(spark, small_tables, "documents").select("doc_id", "text").collect()]
    got = {r[0]: tuple(r[1:]) for r in queries.repeated_passages(spark, small_tables).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()}
    assert got == plain.repeated_bytes(docs)


def test_odd_rows(spark):
    """Made-up texts: runs of one letter, periodic text, edits inside copies, exactly 49 to 51 equal bytes."""
    rng = random.Random(2)
    letters = lambda n: "".join(rng.choice("abcdü ") for _ in range(n))
    passage = letters(300)
    texts = [None, "", "short", "a" * 500, "b" + "a" * 80, "ab" * 100, "ba" * 70, passage, letters(90) + passage[:120],
             passage[:100] + "X" + passage[101:], letters(60) + passage[40:89] + letters(60), passage, passage[7:57],
             *[letters(30) + passage[k:k + 50 + k] + letters(30) for k in range(0, 60, 7)]]
    rows = [(i * 3, t, "own") for i, t in enumerate(texts)]
    assert digest(remove_repeats(spark.createDataFrame(rows, SCHEMA))) == plain.repeated_bytes([r[:2] for r in rows])


def test_repeated_and_missing_ids(spark):
    text = "x%sy" % ("The same words stand in all of these rows. " * 2)
    rows = [(None, text, None), (5, text, None), (5, text, None), (9, text, None), (5, "Another text. " + text, None)]
    got = sorted((r.doc_id or 0, len(r.removed)) for r in remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(0, 0), (5, 0), (5, 0), (5, 0), (9, 1)]
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_common_start_in_many_surroundings(spark):
    """Made-up texts: one passage in 400 surroundings, with copies of whole texts among them."""
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = letters(70)
    texts = [letters(40) + passage + letters(40) for _ in range(400)]
    rows = [(i, t) for i, t in enumerate(texts + texts[::7])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    for name in ("key", "_key", "least", "shared", "ranges", "id", "_info"):
        docs = docs.withColumn(name, F.lit("own"))
    got = remove_repeats(docs)
    assert digest(got) == plain.repeated_bytes(rows)
    assert got.select("key", "_key", "least", "shared", "ranges", "id", "_info").distinct().collect() == [("own",) * 7]


def test_one_passage_in_several_surroundings_is_not_sorted(monkeypatch):
    """Made-up texts: what a passage's surroundings have in common by chance is cut off before suffixes are sorted."""
    sorted_texts = []
    search = passages.repeats_within
    monkeypatch.setattr(passages, "repeats_within", lambda texts, first: sorted_texts.extend(texts) or search(texts, first))
    passage = "".join(random.Random(7).choice("abcdefgh ") for _ in range(90)).encode()
    found = passages.repeats_between([b"12" + passage, b"34" + passage, b"52" + passage], np.array([1, 2, 3]))
    assert found == [[], [{"start": 2, "end": 92}], [{"start": 1, "end": 92}]]
    assert not sorted_texts


def test_texts_under_shared_hashes_are_searched_together(monkeypatch):
    """Made-up texts, filed under so few different hashes that strangers meet: nothing more is found."""
    monkeypatch.setattr(passages, "FIRST_BITS", 4)
    monkeypatch.setattr(passages, "LATER_BITS", np.uint64(3 << 62))
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = letters(90)
    segments = [t.encode() for t in (letters(60) + passage, passage + letters(60), letters(200))]
    send, texts = passages._segment_texts(3), pa.array([s.decode() for s in segments])
    shared = [sorted({int(h) % (3 << 4) for h in passages._segments(b)[3]}) for b in blocks(texts, 1)]
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2, 3]), texts, pa.array(shared, pa.list_(pa.int64()))], names=["id", "text", "shared"])
    rows = pa.Table.from_batches(send(iter([batch]))).sort_by([("filed", "ascending"), ("bytes", "ascending")]).combine_chunks()
    found = pa.Table.from_batches(passages._find(iter(rows.to_batches()))).to_pylist()
    assert len(set(rows["filed"].to_pylist())) <= 4 < rows.num_rows
    assert found and {r["first"] for r in found} <= {1, 2}
