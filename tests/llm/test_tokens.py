"""Token ids and alignments against the tokenizers' own libraries."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import plain
import tiktoken
from pyspark.sql import functions as F

from careline.llm import byte_bpe, queries, token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def odd_texts() -> list[str | None]:
    """Made-up texts: white space of all kinds, rare and new letters, one long word, marks of special tokens."""
    rng = random.Random(4)
    pools = ["etaoinsrh ", "aA1!' \n\t\x1c\u0085 　", "   ab", "éßñ 漢字かな한글", byte_bpe.LATER.replace("-", ""),
             [chr(c) for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000]]
    made = ["".join(rng.choice(rng.choice(pools)) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    return [None, "", " ", "\n\n", "<|endoftext|><s>", "don't  we'll", "ab" * 20_000, "x" * 5_000, "▁a b▁", *made]


def test_ids_equal_those_of_the_library(spark):
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts()
    known = byte_bpe.load_ranks(spark, RANKS)
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumn("ids", byte_bpe.encode(F.col("text"), known))
    for i, ids, back in df.select("id", "ids", byte_bpe.decode(F.col("ids"), known)).collect():
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(texts[i] or ""), repr(texts[i])
        assert bytes(back).decode() == (texts[i] or "")


def test_matches_joined_together():
    """Made-up matches get the same ids together as each gets alone, also where equal pairs overlap."""
    with open(RANKS, "rb") as file:
        coder = byte_bpe.Coder({base64.b64decode(a): int(b) for a, b in map(bytes.split, file)})
    rng = random.Random(6)
    pools = ["etaoinsrh", "aA1!' ", "ab", "a", "éßñ漢字"]
    matches = [" the", "x", *["".join(rng.choice(pool) for _ in range(rng.randint(1, 40))) for pool in pools for _ in range(300)]]
    assert coder.join_all(matches) == [coder.join(m.encode()) for m in matches]


def test_round_trip_of_a_table(spark, small_tables):
    texts = {r.doc_id: r.text for r in queries.table(spark, small_tables, "documents").select("doc_id", "text").collect()}
    got = {r.doc_id: r for r in queries.token_round_trip(spark, small_tables).collect()}
    assert {i: r.decoded_sha256 for i, r in got.items()} == {i: plain.sha(t or "") for i, t in texts.items()}


def test_alignment_of_odd_texts(spark):
    texts = odd_texts()
    files = token_alignment.load_tokenizers(spark, os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model"))
    got = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select(
        "id", token_alignment.align(F.col("text"), files).alias("t")).select("id", "t.n_a", "t.n_b", "t.groups").collect()
    assert {r.id: tuple(r[1:]) for r in got} == {i: found[:3] for i, found in plain.alignments(dict(enumerate(texts)), FOLDER).items()}


def test_alignment_of_a_table(spark, small_tables):
    texts = {r.doc_id: r.text for r in queries.table(spark, small_tables, "documents").select("doc_id", "text").collect()}
    found = plain.alignments(texts, FOLDER)
    got = {r.doc_id: tuple(r[1:]) for r in queries.token_alignment_counts(spark, small_tables).collect()}
    assert got == plain.alignment_counts(found)


def test_no_texts(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.token_round_trip(spark, str(tmp_path)).count() == 0
    assert queries.token_alignment_counts(spark, str(tmp_path)).count() == 0


def test_alignment_of_texts_side_by_side():
    """Texts aligned together keep apart, also beside texts without tokens."""
    texts = [None, "don't", "", "", "漢字 and words", " ", "a\nb", None]
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(FOLDER, name), "rb") as file:
            files.append(file.read())
    aligner = token_alignment.Aligner(*files)
    together = aligner.align(texts).to_pylist()
    assert together == [aligner.align([t]).to_pylist()[0] for t in texts]
    assert [(r["n_a"], r["n_b"], r["groups"]) for r in together] == [
        found[:3] for _, found in sorted(plain.alignments(dict(enumerate(texts)), FOLDER).items())]
