"""Benchmark decontamination: find test items inside training documents.

Test items are cut into windows of consecutive normalised words.  Their hashes
form a set that every task holds while it slides the same windows over its
documents; each hit is confirmed word by word.  A document word is *hit* when it
lies inside any occurrence of a window.

The set is broadcast only while it has at most ``max_windows`` windows.  A larger
benchmark is matched by a join on the window hashes instead, so no task has to hold it; its
hits are confirmed word by word all the same.

Defined results: null and empty texts have no words and no hits; an item with fewer
words than a window is one window, without words none; items without an id mark
words but are not listed; equal ids count as one item; repeated document rows each
get their own result; a column named like the result is replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careline.llm.columns import fresh
from careline.llm.words import ALPHANUMERIC, BYTE_VALUES, LOWER, blocks, find_words, run_hashes

WINDOW_WORDS = 10
MAX_BROADCAST_WINDOWS = 500_000

LEAKS = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:bigint,end:bigint>>>"
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_WINDOWS = "array<struct<n:int,hash:bigint,words:string>>"


def _normalised(block):
    data = LOWER[block.data]
    words = find_words(data, block.offsets, ALPHANUMERIC)
    return data, words, run_hashes(BYTE_VALUES[data], words.starts, words.ends)


def _window_text(data: np.ndarray, words, first: int, n: int) -> str:
    return b" ".join(data[s:e].tobytes() for s, e in
                     zip(words.starts[first:first + n], words.ends[first:first + n])).decode("utf-8", "replace")


def item_windows(text: Column, window: int = WINDOW_WORDS) -> Column:
    """The windows of a test item, each with its length, a hash and its words."""

    def cut(texts: pa.Array) -> pa.Array:
        found = []
        for block in blocks(texts):
            data, words, hashes = _normalised(block)
            for lo, hi in zip(words.first, words.first[1:]):
                n = min(window, hi - lo)
                at = np.arange(lo, hi - n + 1) if n else np.zeros(0, np.int64)
                keys = run_hashes(hashes, at, at + n).view(np.int64)
                found.append([{"n": int(n), "hash": int(k), "words": _window_text(data, words, a, n)} for a, k in zip(at, keys)])
        return pa.array(found, pa.list_(pa.struct(
            [("n", pa.int32()), ("hash", pa.int64()), ("words", pa.string())])))

    return F.arrow_udf(cut, _WINDOWS)(text)


def benchmark_windows(benchmark: DataFrame, text: str = "text", item: str = "item_id",
                      window: int = WINDOW_WORDS) -> DataFrame:
    """One row per distinct window of the benchmark, with the ids of its items as text."""
    each = benchmark.select(F.col(item).cast("string").alias("item"),
                            F.explode(item_windows(F.col(text), window)).alias("w"))
    return each.groupBy("w.n", "w.hash", "w.words").agg(F.collect_set("item").alias("items"))


class _WindowSet:
    """Windows of one length, sorted by hash, behind a small table of their leading bits."""

    BITS = 20

    def __init__(self, rows: list):
        rows = sorted(rows, key=lambda r: r.hash % 2**64)
        self.hashes = np.array([r.hash for r in rows], np.int64).view(np.uint64)
        self.words = [r.words for r in rows]
        self.items = [r.items for r in rows]
        self.leading = np.zeros(1 << self.BITS, bool)
        self.leading[self.hashes >> np.uint64(64 - self.BITS)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` whose value is in the set, and where it is there."""
        maybe = np.flatnonzero(self.leading[hashes >> np.uint64(64 - self.BITS)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        same = self.hashes[at] == hashes[maybe]
        return maybe[same], at[same]


def merged_spans(spans: list[tuple[int, int]]) -> list[dict]:
    """Overlapping and touching spans as one."""
    out: list[dict] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def _leak_array(counts: list[int], spans: list[list], items: list[set]) -> pa.Array:
    merged = [merged_spans(s) for s in spans]
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array([sum(s["end"] - s["start"] for s in m) for m in merged], pa.int64()),
         pa.array([sorted(i) for i in items], pa.list_(pa.string())), pa.array(merged, pa.list_(_SPAN))],
        ["n_words", "n_hit", "items", "spans"])


def _scan(windows, text: Column) -> Column:
    """The leaks of each text, looked up in a broadcast dictionary of window sets by length."""

    def scan(texts: pa.Array) -> pa.Array:
        counts, spans, items = [], [], []
        for block in blocks(texts):
            data, words, hashes = _normalised(block)
            rows = words.rows()
            counts += words.counts().tolist()
            here, named = [[] for _ in range(len(block))], [set() for _ in range(len(block))]
            for n, known in windows.value.items():
                at = np.arange(max(0, len(rows) - n + 1))
                at = at[rows[:len(at)] == rows[n - 1:]]
                hits, which = known.find(run_hashes(hashes, at, at + n))
                for first, w in zip(at[hits].tolist(), which.tolist()):
                    if _window_text(data, words, first, n) == known.words[w]:
                        row = rows[first]
                        begin = first - int(words.first[row])
                        here[row].append((begin, begin + n))
                        named[row].update(known.items[w])
            spans += here
            items += named
        return _leak_array(counts, spans, items)

    return F.arrow_udf(scan, LEAKS)(text)


def _joined(docs: DataFrame, windows: DataFrame, text: str, into: str) -> DataFrame:
    """The same leaks by a join on window hashes, for a benchmark too large to broadcast."""
    lengths = [r.n for r in windows.select("n").distinct().collect()]

    def cut(texts: pa.Array) -> pa.Array:
        out = []
        for block in blocks(texts):
            _, words, hashes = _normalised(block)
            for lo, hi in zip(words.first, words.first[1:]):
                row = []
                for n in lengths:
                    at = np.arange(lo, max(lo, hi - n + 1))
                    row += [{"n": n, "hash": h, "start": int(a - lo)}
                            for a, h in zip(at, run_hashes(hashes, at, at + n).view(np.int64).tolist())]
                out.append(row)
        return pa.array(out, pa.list_(pa.struct([("n", pa.int32()), ("hash", pa.int64()), ("start", pa.int64())])))

    def confirm(texts: pa.Array, hits: pa.Array) -> pa.Array:
        counts, spans, items, row = [], [], [], 0
        for block in blocks(texts):
            data, words, _ = _normalised(block)
            counts += words.counts().tolist()
            for first, found in zip(words.first, hits[row:row + len(block)].to_pylist()):
                right = [h for h in found or [] if _window_text(data, words, first + h["start"], h["n"]) == h["words"]]
                spans.append([(h["start"], h["start"] + h["n"]) for h in right])
                items.append({i for h in right for i in h["items"]})
            row += len(block)
        return _leak_array(counts, spans, items)

    # Equal texts have equal leaks, so texts are matched once each.
    key, other = fresh(docs, "_text"), fresh(docs, "_same_text")
    digest = F.sha2(F.coalesce(F.col(text), F.lit("")), 256)
    texts = docs.select(digest.alias(other), F.col(text).alias("text")).dropDuplicates([other])
    each = texts.select(other, F.explode(F.arrow_udf(cut, "array<struct<n:int,hash:bigint,start:bigint>>")("text")).alias("w"))
    hits = each.select(other, "w.*").join(windows, ["n", "hash"]).groupBy(other).agg(
        F.collect_list(F.struct("start", "n", "words", "items")).alias("hits"))
    found = texts.join(hits, other, "left").select(other, F.arrow_udf(confirm, LEAKS)("text", "hits").alias(into))
    return docs.drop(into).withColumn(key, digest).join(found, F.col(key) == F.col(other)).drop(key, other)


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text",
               item: str = "item_id", window: int = WINDOW_WORDS, into: str = "leaks",
               max_windows: int = MAX_BROADCAST_WINDOWS) -> DataFrame:
    """``docs`` with a struct column ``into``: word count, hit words, items found, hit word spans."""
    windows = benchmark_windows(benchmark, item_text, item, window)
    # One row more than allowed is enough to know that the set is too large.
    rows = windows.limit(max_windows + 1).collect()
    if len(rows) > max_windows:
        return _joined(docs, windows, text, into)
    sets = {n: _WindowSet([r for r in rows if r.n == n]) for n in {r.n for r in rows}}
    shared = docs.sparkSession.sparkContext.broadcast(sets)
    return docs.withColumn(into, _scan(shared, F.col(text)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents without any benchmark window, with their columns unchanged."""
    mark = fresh(docs, "_leaks")
    found = find_leaks(docs, benchmark, text, into=mark, **options)
    return found.where(F.col(f"{mark}.n_hit") == 0).drop(mark)
