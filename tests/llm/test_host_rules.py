"""Quality rules where junk is spread thinly over hosts, and where one host is full of it."""

from __future__ import annotations

from careline.llm import host_rules

WORDS = [f"word{k}" for k in range(100)]


def document(symbols: int) -> str:
    """A hundred different words with so many symbols; made up for the test."""
    return " ".join(WORDS) + " " + "#" * symbols


def kept(spark, docs):
    df = spark.createDataFrame(docs, "doc_id int, source string, text string")
    return {r.doc_id for r in host_rules.drop_low_quality(df).collect()}


def test_thinly_spread_symbol_junk_goes(spark):
    docs = [(100 * host + k, f"host{host}", document(300 if k == 0 else 0)) for host in range(10) for k in range(25)]
    assert kept(spark, docs) == {i for i, _, _ in docs if i % 100}


def test_borderline_documents_go_only_in_bad_hosts(spark):
    docs = [(100 * host + k, f"host{host}", document(300 if host == 0 and k < 20 else 70 if k == 20 else 0))
            for host in range(10) for k in range(25)]
    assert kept(spark, docs) == {i for i, _, _ in docs if i > 20}
