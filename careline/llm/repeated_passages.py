"""Passages that repeat across documents, found with suffix arrays and removed.

A byte goes if a string of ``LENGTH`` bytes around it also starts in a document with a
smaller id.  To compare only what can be equal, every string of that length is filed under
the smallest hash of the short strings in it.  Neighbouring strings mostly share that
smallest hash and travel as one segment, so a text gives one segment for every 16 bytes or
so.  The work is done in steps that each move little:

1. Of equal texts only the one with the smallest id is searched; the others go whole.
2. Filing hashes alone travel first, packed in arrays.  Those of one text only are done with.
3. Segments under the remaining hashes follow, equal ones folded into one with the smallest id.
4. Different segments under one hash are cut down to the strings they have in common with
   others, folded again, and sorted by their suffixes (see ``suffixes``), which brings equal
   strings together.

What was found for a segment is joined back to its places in the documents, so a passage
that many documents share is never gathered.

Defined results: a null text is empty; strings never reach across documents; rows with
equal ids take nothing from each other; rows with a null id are left as they are and take
nothing from others; columns named like a result are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careline.llm.columns import fresh
from careline.llm.suffixes import suffix_array
from careline.llm.words import BYTE_VALUES, Block, blocks, mix, run_hashes, window_hashes

LENGTH = 50
#: Length of the short strings whose smallest hash files a long one.
SHORT = 20
#: Bytes whose suffixes are sorted at a time, if the segments under one hash are not more.
SORT_BYTES = 1 << 18
#: Filing hashes a task gathers before it sends them, so that they fill long arrays.
GATHERED = 1 << 20
#: Segments a task gathers before it sends them, so that equal ones are sent once.
FOLDED = 1 << 18
#: Bits of a filing hash that travel first, besides the part it is sent to.  Should two hashes share both, more is
#: searched, and no more is found.
FIRST_BITS = 32
#: Bits of a filing hash that travel with segments.  The lower half is zero, which takes little room in a shuffle;
#: segments of hashes that share the upper one are searched together.
LATER_BITS = np.uint64(0xFFFFFFFF << 32)

_RANGE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_RANGES = "array<struct<start:bigint,end:bigint>>"
_SEGMENTS = pa.schema([("filed", pa.int64()), ("print", pa.int64()), ("first", pa.int64()), ("last", pa.int64()),
                       ("bytes", pa.binary())])
_SENT = "filed bigint, first bigint, more bigint, bytes binary"
_FOUND = pa.schema([("filed", pa.int64()), ("print", pa.int64()), ("first", pa.int64()), ("size", pa.int64()),
                    ("repeats", pa.list_(_RANGE))])


def _segments(block: Block) -> tuple[np.ndarray, ...]:
    """Text, start, end, filing hash and fingerprint of each segment of a block."""
    data, n = block.data, len(block.data) - LENGTH + 1
    if n < 1:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    values = BYTE_VALUES[data]
    smallest, width = window_hashes(values, SHORT), 1
    while width < LENGTH - SHORT + 1:
        step = min(width, LENGTH - SHORT + 1 - width)
        smallest, width = np.minimum(smallest[:-step], smallest[step:]), width + step
    # Strings that begin in the last bytes of a text would reach into the next one.
    whole, edges = np.ones(n, bool), np.unique(block.offsets[1:-1])
    for back in range(1, LENGTH):
        at = edges - back
        whole[at[(at >= 0) & (at < n)]] = False
    same = (smallest[1:] == smallest[:-1]) & whole[1:] & whole[:-1]
    starts = np.flatnonzero(whole & ~np.append(False, same))
    ends = np.flatnonzero(whole & ~np.append(same, False)) + LENGTH
    return np.searchsorted(block.offsets, starts, "right") - 1, starts, ends, smallest[starts], run_hashes(values, starts, ends)


def _shorten(hashes: np.ndarray, parts: int) -> np.ndarray:
    """What travels first of filing hashes: the part as remainder, and ``FIRST_BITS`` more."""
    return hashes % np.uint64(parts << FIRST_BITS)


def _pack(filed: np.ndarray, texts: np.ndarray, parts: int) -> pa.RecordBatch:
    """Different pairs of shortened filing hash and text, as one row of arrays for each of ``parts`` parts."""
    part = (filed % np.uint64(parts)).astype(np.int32)
    order = np.lexsort((filed, texts, part))
    filed, texts, part = filed[order], texts[order], part[order]
    new = np.ones(len(order), bool)
    new[1:] = (filed[1:] != filed[:-1]) | (texts[1:] != texts[:-1])
    filed, texts, part = filed[new], texts[new], part[new]
    at = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    ends = pa.array(np.append(at, len(part)).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [pa.array(part[at]), pa.ListArray.from_arrays(ends, pa.array((filed // np.uint64(parts)).astype(np.uint32).view(np.int32))),
         pa.ListArray.from_arrays(ends, pa.array(texts))], names=["part", "rest", "texts"])


def _filing_hashes(parts: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filed, texts, size = [], [], 0
        for batch in batches:
            keys, row = batch["key"].to_numpy(), 0
            for block in blocks(batch["text"]):
                of, _, _, hashes, _ = _segments(block)
                filed.append(_shorten(hashes, parts))
                texts.append(keys[row:row + len(block)][of])
                row, size = row + len(block), size + len(of)
                if size >= GATHERED:
                    yield _pack(np.concatenate(filed), np.concatenate(texts), parts)
                    filed, texts, size = [], [], 0
        if size:
            yield _pack(np.concatenate(filed), np.concatenate(texts), parts)
    return send


def _of_several_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows, sorted by ``filed``, whose filing hash has several keys; each once in a batch.

    Only the last row is carried from batch to batch, however many texts share a hash.
    """
    carried, sent = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        filed, keys = batch["filed"].to_numpy(), batch["key"].to_numpy()
        if carried:
            filed, keys = np.append(carried[0], filed), np.append(carried[1], keys)
        # Most hashes stand alone; the others' keys are put in order.  The last hash stays, as it may go on.
        same = filed[1:] == filed[:-1]
        kept = np.append(False, same) | np.append(same, True)
        kept[0] = True
        filed, keys = filed[kept], keys[kept]
        order = np.lexsort((keys, filed))
        filed, keys = filed[order], keys[order]
        new = np.append(True, (filed[1:] != filed[:-1]) | (keys[1:] != keys[:-1]))
        filed, keys = filed[new], keys[new]
        group = np.cumsum(np.append(True, filed[1:] != filed[:-1])) - 1
        several = np.bincount(group) > 1
        several[0] |= sent
        emit = several[group]
        emit[0] &= not sent
        carried, sent = (filed[-1], keys[-1]), bool(several[-1])
        yield pa.RecordBatch.from_arrays([pa.array(keys[emit]), pa.array(filed[emit])], names=["key", "filed"])


def _wanted(batch: pa.RecordBatch, parts: int) -> Iterator[tuple[Block, np.ndarray, tuple[np.ndarray, ...]]]:
    """Blocks of a batch of texts, the row of each segment, and its segments under ``shared`` hashes."""
    row, lists = 0, batch["shared"]
    for block in blocks(batch["text"]):
        part = lists.slice(row, len(block))
        of_hash = np.repeat(np.arange(len(block)), part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        hashes = part.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        found = _segments(block)
        # A text's hashes differ from those of others in a block once its number is mixed in.
        salt = lambda of: mix(of.astype(np.uint64) + np.uint64(1))
        inside = np.isin(_shorten(found[3], parts) ^ salt(found[0]), hashes ^ salt(of_hash))
        of, starts, ends, filed, prints = (x[inside] for x in found)
        yield block, of + row, (of, starts, ends, filed & LATER_BITS, prints)
        row += len(block)


def _places(parts: int):
    """Where each wanted segment of a text begins, with its filing hash and fingerprint."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nth, ids = batch["nth"].to_numpy(), batch["id"].to_numpy()
            for block, rows, (of, starts, _, filed, prints) in _wanted(batch, parts):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (nth[rows], ids[rows], filed.view(np.int64), prints.view(np.int64),
                                           starts - block.offsets[of])], names=["nth", "id", "filed", "print", "start"])
    return send


def _fold(rows: pa.Table) -> pa.RecordBatch:
    """Equal segments as one, with the smallest and largest id they occur under."""
    filed, prints, first, last = (rows[c].to_numpy() for c in ("filed", "print", "first", "last"))
    order = np.lexsort((prints, filed))
    new = np.flatnonzero(np.append(True, (filed[order][1:] != filed[order][:-1]) | (prints[order][1:] != prints[order][:-1])))
    at = order[new]
    return pa.RecordBatch.from_arrays(
        [pa.array(filed[at]), pa.array(prints[at]), pa.array(np.minimum.reduceat(first[order], new)),
         pa.array(np.maximum.reduceat(last[order], new)), rows["bytes"].combine_chunks().take(pa.array(at))], schema=_SEGMENTS)


def _sent(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Segments as they travel: what can be computed again is left out, and small numbers take little room."""
    more = rows["last"].to_numpy() - rows["first"].to_numpy()
    return pa.RecordBatch.from_arrays([rows["filed"], rows["first"], pa.array(more), rows["bytes"]],
                                      names=["filed", "first", "more", "bytes"])


def _segment_texts(parts: int):
    """The wanted segments of all texts, equal ones folded among each ``FOLDED`` of them."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            ids = batch["id"].to_numpy()
            for block, rows, (_, starts, ends, filed, prints) in _wanted(batch, parts):
                if not len(rows):
                    continue
                whole, owner = block.data.tobytes(), pa.array(ids[rows])
                waiting.append(_fold(pa.Table.from_arrays(
                    [pa.array(filed.view(np.int64)), pa.array(prints.view(np.int64)), owner, owner,
                     pa.array([whole[s:e] for s, e in zip(starts.tolist(), ends.tolist())], pa.binary())], schema=_SEGMENTS)))
                size += waiting[-1].num_rows
                if size >= FOLDED:
                    yield _sent(_fold(pa.Table.from_batches(waiting)))
                    waiting, size = [], 0
        if waiting:
            yield _sent(_fold(pa.Table.from_batches(waiting)))
    return send


def repeats_within(segments: list[bytes], first: np.ndarray) -> list[list[dict]]:
    """For each segment, the ranges covered by strings that another one has under a smaller id."""
    sizes = np.array([len(s) for s in segments])
    ends = np.cumsum(sizes + 1)
    # A separator after each segment, smaller than all bytes, and a last symbol smaller still.
    symbols = np.full(ends[-1] + 1, 1, np.int64)
    owner = np.repeat(np.arange(len(segments)), sizes + 1)
    inside = np.ones(ends[-1], bool)
    inside[ends - 1] = False
    symbols[:-1][inside] = np.frombuffer(b"".join(segments), np.uint8).astype(np.int64) + 2
    symbols[-1] = 0
    order = suffix_array(symbols)[1:]
    order = order[ends[owner[order]] - 1 - order >= LENGTH]
    strings = np.lib.stride_tricks.sliding_window_view(symbols.astype(np.int16), LENGTH)
    new = np.ones(len(order), bool)
    new[1:] = (strings[order[1:]] != strings[order[:-1]]).any(1)
    ids = first[owner[order]]
    least = np.minimum.reduceat(ids, np.flatnonzero(new))[np.cumsum(new) - 1]
    out: list[list[dict]] = [[] for _ in segments]
    for at in np.sort(order[least < ids]).tolist():
        here = out[owner[at]]
        start = at - int(ends[owner[at]] - 1 - sizes[owner[at]])
        if here and start <= here[-1]["end"]:
            here[-1]["end"] = start + LENGTH
        else:
            here.append({"start": start, "end": start + LENGTH})
    return out


def repeats_between(segments: list[bytes], first: np.ndarray) -> list[list[dict]]:
    """As ``repeats_within``, but only what segments of different ids have in common is sorted."""
    sizes = np.array([len(s) for s in segments])
    begins = np.cumsum(sizes) - sizes
    values = BYTE_VALUES[np.frombuffer(b"".join(segments), np.uint8)]
    owner = np.repeat(np.arange(len(segments)), sizes - LENGTH + 1)
    at = np.arange(len(owner)) + owner * (LENGTH - 1)
    hashes = run_hashes(values, at, at + LENGTH)
    order = np.lexsort((first[owner], hashes))
    new = np.flatnonzero(np.append(True, hashes[order][1:] != hashes[order][:-1]))
    ids = first[owner[order]]
    common = np.zeros(len(order), bool)
    common[order] = np.repeat(ids[new] < ids[np.append(new[1:], len(order)) - 1], np.diff(np.append(new, len(order))))

    out: list[list[dict]] = [[] for _ in segments]
    starts = at[common]
    if not len(starts):
        return out
    edge = np.flatnonzero(np.append(True, owner[common][1:] != owner[common][:-1]))
    of, lo = owner[common][edge], starts[edge]
    hi = starts[np.append(edge[1:], len(starts)) - 1] + LENGTH
    cut = [segments[k][a:b] for k, a, b in zip(of.tolist(), (lo - begins[of]).tolist(), (hi - begins[of]).tolist())]
    least: dict[bytes, int] = {}
    for text, id in zip(cut, first[of].tolist()):
        least[text] = min(id, least.get(text, id))
    # Folded texts have less in common than before, so they are cut again while that leaves much less to sort.
    search = repeats_between if 4 * sum(map(len, least)) <= 3 * len(values) else repeats_within
    inner = dict(zip(least, search(list(least), np.array(list(least.values())))))
    for k, text, offset, id in zip(of.tolist(), cut, (lo - begins[of]).tolist(), first[of].tolist()):
        ranges = [{"start": 0, "end": len(text)}] if id > least[text] else inner[text]
        out[k] = [{"start": r["start"] + offset, "end": r["end"] + offset} for r in ranges]
    return out


def _judge(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """What repeats among segments sorted by filing hash and bytes; no hash is cut in two."""
    if not rows.num_rows:
        return
    filed, first, more = (rows[c].to_numpy() for c in ("filed", "first", "more"))
    last = first + more
    held = rows["bytes"].combine_chunks()
    ends = np.frombuffer(held.buffers()[1], np.int32)[held.offset:held.offset + len(held) + 1].astype(np.int64)
    values = BYTE_VALUES[np.frombuffer(held.buffers()[2], np.uint8)[ends[0]:ends[-1]]]
    prints = run_hashes(values, ends[:-1] - ends[0], ends[1:] - ends[0]).view(np.int64)
    new = np.ones(len(filed), bool)
    new[1:] = (filed[1:] != filed[:-1]) | (prints[1:] != prints[:-1])
    at = np.flatnonzero(new)
    first, last, filed, prints = np.minimum.reduceat(first, at), np.maximum.reduceat(last, at), filed[at], prints[at]
    sizes = np.diff(ends)[at]
    apart = filed[1:] != filed[:-1]
    alone = np.append(True, apart) & np.append(apart, True)
    repeats: dict[int, list[dict]] = {}
    several = np.flatnonzero(~alone)
    texts = rows["bytes"].take(pa.array(at[several])).to_pylist()
    total, begin = 0, 0
    for k in range(len(several)):
        total += len(texts[k]) + 1
        ends_here = k + 1 == len(several) or filed[several[k + 1]] != filed[several[k]]
        if ends_here and (total >= SORT_BYTES or k + 1 == len(several)):
            part = several[begin:k + 1]
            repeats.update(zip(part.tolist(), repeats_between(texts[begin:k + 1], first[part])))
            total, begin = 0, k + 1
    keep = [k for k in range(len(at)) if first[k] < last[k] or repeats.get(k)]
    yield pa.RecordBatch.from_arrays([pa.array(filed[keep]), pa.array(prints[keep]), pa.array(first[keep]), pa.array(sizes[keep]),
                                      pa.array([repeats.get(k, []) for k in keep], pa.list_(_RANGE))], schema=_FOUND)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        filed = batch["filed"].to_numpy()
        cut = int(np.searchsorted(filed, filed[-1]))
        if cut or (waiting and waiting[-1]["filed"][-1].as_py() != filed[0]):
            yield from _judge(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield from _judge(pa.Table.from_batches(waiting))


def _without(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Each text's bytes outside the ranges, its size, and the ranges merged."""
    out = []
    for text, found in zip(texts, ranges):
        data, kept, merged, at = (text.as_py() or "").encode(), [], [], 0
        for start, end in sorted((r["start"], r["end"]) for r in found.as_py() or []):
            if merged and start <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], end)
            else:
                merged.append({"start": start, "end": end})
        for r in merged:
            kept.append(data[at:r["start"]])
            at = r["end"]
        out.append({"n_bytes": len(data), "kept": b"".join([*kept, data[at:]]), "removed": merged})
    return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("kept", pa.binary()), ("removed", pa.list_(_RANGE))]))


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes``, the bytes ``kept`` and the byte ranges ``removed`` of each text."""
    docs = docs.drop("n_bytes", "kept", "removed")
    mark, info, result = fresh(docs, "_key"), fresh(docs, "_info"), fresh(docs, "_result")
    id_, text_ = F.col(id).cast("bigint"), F.col(text)
    # Texts are equal if both hashes are.
    key, other = F.xxhash64(text), F.xxhash64(F.lit(1), text_)
    long_enough = id_.isNotNull() & (F.octet_length(text) >= LENGTH)
    # Rows without an id match nothing, but must not all meet in one task.
    row_key = F.coalesce(id_, key)
    # Which of the texts under its id a row has, from 1; there is more than one only if ids clash.
    nth = F.array_position(F.transform(f"{info}.texts", lambda e: id_.isNotNull() & (e["key"] == key)
                                       & (e["other"] == other)), True)

    # Of each text the smallest id; a row that is not among them is a copy.
    texts = docs.where(long_enough).groupBy(key.alias("key"), other.alias("other")).agg(F.min(id_).alias("id"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = docs.where(long_enough).select(key.alias("key"), text_.alias("text")) \
        .mapInArrow(_filing_hashes(parts), "part int, rest array<int>, texts array<bigint>") \
        .repartitionById(parts, F.col("part")).select("part", "texts", F.posexplode("rest").alias("at", "rest")) \
        .select((F.col("rest").bitwiseAND(F.lit(0xFFFFFFFF)) * parts + F.col("part")).alias("filed"), F.get("texts", "at").alias("key")) \
        .sortWithinPartitions("filed").mapInArrow(_of_several_texts, "key bigint, filed bigint")
    searched = texts.join(shared.groupBy("key").agg(F.collect_list("filed").alias("shared")), "key", "left") \
        .groupBy(F.col("id").alias(mark)).agg(F.sort_array(F.collect_list(F.struct("key", "other", "shared"))).alias("texts")) \
        .select(mark, F.struct("texts").alias(info))
    # Both joins of the documents are outer ones, so that Spark shuffles them once for both.  A
    # plain comparison would turn this one into an inner join.
    wanted = docs.join(searched, row_key == F.col(mark), "left").where(F.coalesce(nth > 0, F.lit(False))) \
        .select(nth.alias("nth"), id_.alias("id"), text_.alias("text"),
                F.element_at(f"{info}.texts", nth.cast("int"))["shared"].alias("shared"))

    found = wanted.mapInArrow(_segment_texts(parts), _SENT) \
        .repartition("filed").sortWithinPartitions("filed", "bytes") \
        .mapInArrow(_find, f"filed bigint, print bigint, first bigint, size bigint, repeats {_RANGES}")
    places = wanted.mapInArrow(_places(parts), "nth bigint, id bigint, filed bigint, print bigint, start bigint")
    moved = F.transform("repeats", lambda r: F.struct((r["start"] + F.col("start")).alias("start"),
                                                      (r["end"] + F.col("start")).alias("end")))
    ranges = F.when(F.col("id") > F.col("first"), F.array(F.struct("start", (F.col("start") + F.col("size")).alias("end")))).otherwise(moved)
    by_id = places.join(found, ["filed", "print"]).select("nth", "id", F.explode(ranges).alias("range")) \
        .groupBy("id").agg(F.collect_set(F.struct("nth", "range.start", "range.end")).alias("ranges"))
    known = texts.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("key", "other"))).alias("texts")).join(by_id, "id", "left") \
        .select(F.col("id").alias(mark), F.struct("texts", "ranges").alias(info))

    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("start"), F.octet_length(text).cast("bigint").alias("end")))
    inside = F.transform(F.filter(f"{info}.ranges", lambda r: r["nth"] == nth), lambda r: F.struct(r["start"], r["end"]))
    cut = F.arrow_udf(_without, f"struct<n_bytes:bigint,kept:binary,removed:{_RANGES}>")
    return docs.join(known, row_key == F.col(mark), "left") \
        .withColumn(result, cut(text_, F.when(nth > 0, inside).when(long_enough, whole))) \
        .drop(mark, info).select("*", f"{result}.*").drop(result)
