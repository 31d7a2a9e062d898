"""Benchmark leaks: both ways of matching against a plain version, and odd rows."""

from __future__ import annotations

import plain
import pytest

from careline.llm import decontamination, queries


@pytest.mark.parametrize("max_windows", [decontamination.MAX_BROADCAST_WINDOWS, 0])
def test_large_and_small_benchmarks(spark, small_tables, max_windows):
    """With no window allowed in the broadcast set, all are matched by the join."""
    docs, items = (queries.table(spark, small_tables, n) for n in ("documents", "benchmark"))
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    expected = plain.leaks(rows, [tuple(r) for r in items.select("item_id", "text").collect()])
    got = decontamination.find_leaks(docs.select("doc_id", "text"), items, max_windows=max_windows).collect()
    assert {r.doc_id: (r.leaks.n_words, r.leaks.n_hit, len(r.leaks["items"]), plain.sha(",".join(sorted(r.leaks["items"]))),
                       r.leaks.n_hit > 0) for r in got} == expected


@pytest.mark.parametrize("max_windows", [10, 0])
def test_odd_rows(spark, max_windows):
    """Made-up rows: nulls, repeats, and columns named like the helpers."""
    schema = "doc_id bigint, text string, _leaks int, _text int, leaks int"
    rows = [(1, "so it says: Short Item here", 1, 2, 3), (1, "so it says: Short Item here", 1, 2, 3), (2, None, 4, 5, 6), (None, "", 7, 8, 9)]
    items = spark.createDataFrame([("a", "short item"), ("b", None), (None, "..."), ("c", "")], "item_id string, text string")
    docs = spark.createDataFrame(rows, schema)
    kept = decontamination.drop_contaminated(docs, items, max_windows=max_windows)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows[2:], key=str)
    assert decontamination.find_leaks(docs, items.where("false"), max_windows=max_windows).where("leaks.n_hit > 0").count() == 0
    assert decontamination.drop_contaminated(docs.where("false"), items, max_windows=max_windows).count() == 0
