"""The corpus pipeline: what each stage keeps, on a whole small table and on odd rows."""

from __future__ import annotations

import plain

import corpus_pipeline
from careline.llm.queries import table


def test_stages(spark, small_tables):
    docs = table(spark, small_tables, "documents")
    judged = plain.quality([tuple(r) for r in docs.select("doc_id", "text", "source").collect()])
    items = [tuple(r) for r in table(spark, small_tables, "benchmark").select("item_id", "text").collect()]
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        before = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
        kept = stage(spark, docs, small_tables)
        if name != "source_mix":
            assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), kept.schema)
        seen[name] = before, [(r.doc_id, r.text) for r in docs.collect()]

    before, after = seen["quality_rules"]
    failed = {i for i, t in before if (c := plain.text_counts(t))[0] < 50 or 100 * c[4] > 50 * c[0] or c[2] > c[0]}
    assert {i for i, _ in after} <= {i for i, _ in before} - failed
    assert {i for i, _ in after} == {i for i, (_, kept) in judged.items() if kept}
    before, after = seen["near_duplicates"]
    assert {i for i, _ in after} == {i for i, (_, _, kept) in plain.near_duplicates(before).items() if kept}
    before, after = seen["benchmark_leaks"]
    assert {i for i, _ in after} == {i for i, found in plain.leaks(before, items).items() if not found[-1]}
    before, after = seen["personal_data"]
    assert len(after) == len(before) > 0
    assert not any(plain.personal_data(t) for _, t in after)
    before, after = seen["source_mix"]
    words = lambda rows: sum(len(plain.WORD.findall(t)) for _, t in rows)
    assert abs(words(after) - 1.5 * words(before)) <= 20
