"""Every corpus query over a whole small table set, against its plain version."""

from __future__ import annotations

from collections import defaultdict

import pytest

import plain
from careline.llm import queries


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def docs(spark, small_tables):
    return rows(queries.table(spark, small_tables, "documents").select("doc_id", "text"))


@pytest.fixture(scope="module")
def pages(spark, small_tables):
    return rows(queries.table(spark, small_tables, "pages").select("page_id", "url", "html"))


def by_id(df, *columns):
    found = rows(df.select(*columns))
    assert len({r[0] for r in found}) == len(found)
    return {r[0]: r[1:] for r in found}


def test_page_archives(spark, small_tables, pages):
    got = by_id(queries.page_archives(spark, small_tables), "page_id", "payload_bytes", "payload_digest",
                "record_type", "refers_to")
    assert got == plain.archives(pages)


def test_duplicate_groups(spark, small_tables, docs):
    got = by_id(queries.duplicate_groups(spark, small_tables), "doc_id", "n_shingles", "component_id", "kept")
    assert got == plain.near_duplicates(docs)


def test_source_mix(spark, small_tables, docs):
    got = rows(queries.source_mix(spark, small_tables).select("doc_id", "size", "source_size", "target", "taken", "source"))
    sizes = {i: len(plain.WORD.findall(t or "")) for i, t in docs}
    assert {r[0]: r[1] for r in got} == sizes
    taken, targets = defaultdict(int), {}
    for _, size, source_size, target, words, source in got:
        assert 0 <= words <= 2 * size
        taken[source] += words
        targets[source] = (source_size, target)
    assert sum(t for _, t in targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, (source_size, target) in targets.items():
        assert target <= 2 * source_size + 1e-6
        assert abs(taken[source] - target) <= 1


def test_document_quality(spark, small_tables, docs):
    got = by_id(queries.document_quality(spark, small_tables), "doc_id", "n_words", "word_chars", "n_symbols",
                "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    judged = plain.quality(rows(queries.table(spark, small_tables, "documents").select("doc_id", "text", "source")))
    for i, text in docs:
        counts = plain.text_counts(text)
        failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        assert got[i][:6] == (*counts, failed)
        assert not (failed and got[i][6])
        assert got[i][5:] == judged[i]


def test_url_verdicts(spark, small_tables, pages):
    got = by_id(queries.url_verdicts(spark, small_tables), "page_id", "host", "path", "rule", "verdict")
    assert got == {i: plain.url_rule(url, queries.URL_RULES) for i, url, _ in pages}


def test_personal_data(spark, small_tables, docs):
    names = ("email", "ip", "card", "phone")
    got = by_id(queries.personal_data(spark, small_tables), "doc_id", "n_email", "n_ip", "n_card", "n_phone",
                "base_sha256", "spans")
    for i, text in docs:
        spans = plain.personal_data(text)
        listed = [f"{names[k]}:{start}:{end}" for start, k, end in spans]
        assert got[i][:4] == tuple(sum(s[1] == k for s in spans) for k in range(4))
        assert got[i][4] == plain.sha(",".join(listed))
        assert set(listed) <= set(got[i][5].split(","))


def test_benchmark_leaks(spark, small_tables, docs):
    items = rows(queries.table(spark, small_tables, "benchmark").select("item_id", "text"))
    got = by_id(queries.benchmark_leaks(spark, small_tables), "doc_id", "n_words", "n_hit", "n_items", "items_sha256",
                "contaminated")
    assert got == plain.leaks(docs, items)


def test_page_texts(spark, small_tables, pages):
    got = by_id(queries.page_texts(spark, small_tables), "page_id", "text", "n_chars")
    assert set(got) == {p[0] for p in pages}
    for text, n in got.values():
        assert n == len(text) and "<p>" not in text


def test_document_scores(spark, small_tables, docs):
    got = by_id(queries.document_scores(spark, small_tables), "doc_id", "quality_score", "kept")
    assert set(got) == {i for i, _ in docs}
    assert all(0 <= score <= 1 for score, _ in got.values())
