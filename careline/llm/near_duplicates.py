"""Near-duplicate documents by a multi-index join on signatures.

A document is the set of its distinct five-word shingles.  Each set gets a signature of
``CHUNKS * WIDTH`` symbols: the smallest value of one hash function each, cut to 16 bits.
Signatures that differ in few symbols belong to similar sets.  If two of them differ in
fewer than ``CHUNKS * (ERRORS + 1)`` symbols, then in at least one chunk they differ in at
most ``ERRORS`` (pigeonhole).  So each chunk is looked up once for every choice of
``ERRORS`` symbols to leave out, and all pairs within that distance meet under some key.
Sets with three quarters in common miss each other about once in 50,000 pairs.

Groups of copies never turn into all their pairs.  Documents with equal sets count as one
from the start.  The others that meet under a key join the group of the key's smallest id.
Within a group, an inverted index of the full sets counts what documents have in common:
first with one document, then only for those not linked with it by then.  A group gives
one link for each two parts that it joins, and links are then followed across groups.
Groups with more than ``GROUP_SHINGLES`` shingles are dealt out as pairs of blocks, so no
task holds a whole large group.

Most texts have no near copy, so most need no shuffle.  A bitmap of bounded size, sent to all
tasks, tells which rows cannot be among the wanted ids.  Only the others are joined by id.

Defined results: texts without words have empty sets and link with nothing; texts of
fewer words than a shingle are one shingle; rows with equal ids are taken as one document
with the largest of its sets; rows with a null id are left out.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careline.llm.columns import checkpointed, fresh
from careline.llm.words import BETWEEN_SPACES, BYTE_VALUES, LOWER, blocks, find_words, mix, run_hashes

SHINGLE_WORDS = 5
MIN_PERCENT = 75
CHUNKS, WIDTH, ERRORS = 8, 4, 1
#: Shingles of one block of a group; a task holds two blocks at most.
GROUP_SHINGLES = 2_000_000
#: Size of the bitmap of wanted ids: 2,000 parts of 4 KB, which with what Spark adds fit into 8 MB.
#: The more ids there are, the more other rows get through; none is missed.
ID_BITS = 2000 * 32768

_SEEDS = np.random.default_rng(75).integers(1, 2**64, (2, CHUNKS * WIDTH), np.uint64) | np.uint64(1)
_KEPT = list(combinations(range(WIDTH), WIDTH - ERRORS))


def _shingle_sets(texts: pa.Array):
    """Per block of texts: all distinct shingle hashes, sorted within each text, and where each text begins."""
    for block in blocks(texts):
        data = LOWER[block.data]
        words = find_words(data, block.offsets, BETWEEN_SPACES)
        hashes = run_hashes(BYTE_VALUES[data], words.starts, words.ends)
        n = words.counts()
        sizes = np.where(n >= SHINGLE_WORDS, n - SHINGLE_WORDS + 1, np.minimum(n, 1))
        first = np.concatenate([[0], np.cumsum(sizes)])
        starts = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], sizes)
        shingles = run_hashes(hashes, starts, starts + np.repeat(np.minimum(n, SHINGLE_WORDS), sizes))
        for lo, hi in zip(first, first[1:]):
            shingles[lo:hi].sort()
        new = np.ones(len(shingles), bool)
        new[1:] = shingles[1:] != shingles[:-1]
        new[first[:-1][sizes > 0]] = True
        yield shingles[new], np.concatenate([[0], np.cumsum(new)])[first]


def _signatures(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of symbols for each non-empty set."""
    out = np.empty((len(starts), CHUNKS * WIDTH), np.uint64)
    for k in range(CHUNKS * WIDTH):
        smallest = np.minimum.reduceat((shingles ^ _SEEDS[0, k]) * _SEEDS[1, k], starts)
        out[:, k] = mix(smallest) & np.uint64(0xFFFF)
    return out


def _lookup_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature and chunk, a key for every choice of symbols that may differ."""
    keys = []
    for chunk in range(CHUNKS):
        for choice, kept in enumerate(_KEPT):
            key = np.full(len(signatures), chunk * len(_KEPT) + choice + 1, np.uint64)
            for symbol in kept:
                key = mix(key * np.uint64(0x10001) + signatures[:, chunk * WIDTH + symbol])
            keys.append(key)
    return np.stack(keys, 1)


def sketch(text: Column) -> Column:
    """Set size, a 128-bit fingerprint of the set, and its lookup keys."""

    def make(texts: pa.Array) -> pa.Array:
        sizes, fingerprints, keys = [], [], []
        for shingles, first in _shingle_sets(texts):
            n = np.diff(first)
            full = np.flatnonzero(n)
            prints, found = np.zeros((len(n), 2), np.uint64), np.zeros((len(n), CHUNKS * len(_KEPT)), np.uint64)
            if len(full):
                starts = first[:-1][full]
                prints[full, 0] = np.add.reduceat(mix(shingles), starts)
                prints[full, 1] = np.add.reduceat(mix(~shingles), starts)
                found[full] = _lookup_keys(_signatures(shingles, starts))
            sizes.append(n)
            fingerprints.append(prints)
            keys.append(found)
        width = CHUNKS * len(_KEPT)
        n = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
        prints = np.concatenate(fingerprints) if sizes else np.zeros((0, 2), np.uint64)
        flat = np.concatenate(keys).reshape(-1) if sizes else np.zeros(0, np.uint64)
        offsets = np.arange(len(n) + 1, dtype=np.int32) * width
        return pa.StructArray.from_arrays(
            [pa.array(n), pa.array(prints[:, 0].copy().view(np.int64)), pa.array(prints[:, 1].copy().view(np.int64)),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))], ["n", "a", "b", "keys"])

    return F.arrow_udf(make, "struct<n:bigint,a:bigint,b:bigint,keys:array<bigint>>")(text)


def shingle_hashes(text: Column) -> Column:
    """The distinct shingles of a text as an array of 64-bit hashes."""

    def make(texts: pa.Array) -> pa.Array:
        values, offsets, at = [], [np.zeros(1, np.int64)], 0
        for shingles, first in _shingle_sets(texts):
            values.append(shingles.view(np.int64))
            offsets.append(first[1:] + at)
            at += len(shingles)
        return pa.ListArray.from_arrays(pa.array(np.concatenate(offsets).astype(np.int32)),
                                        pa.array(np.concatenate(values) if values else np.zeros(0, np.int64)))

    return F.arrow_udf(make, "array<bigint>")(text)


def components(links: DataFrame) -> DataFrame:
    """``id`` and the smallest id that its links reach, for all ids in the links ``a``, ``b``.

    Each round hangs every larger neighbour on the smallest one, then does the same for
    smaller neighbours; links turn into stars around the smallest ids within a few rounds.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, before = checkpointed(links), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        links = checkpointed(small.select("e.*").where("a > b").distinct())
        now = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _common(row: int, ids: np.ndarray, sets: np.ndarray, first: np.ndarray, postings: np.ndarray,
            bounds: np.ndarray) -> np.ndarray:
    """How many shingles each document has in common with document ``row``."""
    shingles = sets[first[row]:first[row + 1]]
    lengths = bounds[shingles + 1] - bounds[shingles]
    skipped = np.repeat(bounds[shingles] - np.cumsum(lengths) + lengths, lengths)
    return np.bincount(postings[skipped + np.arange(len(skipped))], minlength=len(ids))


def links_within(ids: np.ndarray, first: np.ndarray, shingles: np.ndarray, min_percent: int) -> list[tuple[int, int]]:
    """Links that join the documents as all pairs with enough in common would.

    Document ``i`` has ``shingles[first[i]:first[i + 1]]``.  A document that is linked with
    the first one when its turn comes needs no look at the rest: whatever it would still
    link with has a turn of its own or is linked with the first one, too.
    """
    sizes = np.diff(first)
    _, sets = np.unique(shingles, return_inverse=True)
    order = np.argsort(sets, kind="stable")
    postings = np.repeat(np.arange(len(ids)), sizes)[order]
    bounds = np.searchsorted(sets[order], np.arange(sets.max(initial=-1) + 2))
    part, links = np.arange(len(ids)), []
    for row in range(len(ids)):
        if row and part[row] == part[0]:
            continue
        common = _common(row, ids, sets, first, postings, bounds)
        near = np.flatnonzero((100 * common >= min_percent * (sizes + sizes[row] - common)) & (part != part[row]))
        _, one_of_each = np.unique(part[near], return_index=True)
        for other in near[one_of_each]:
            links.append((int(ids[row]), int(ids[other])))
            part[part == part[other]] = part[row]
    return links


def _group_links(members: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Confirmed links among the documents of each group, from ``id`` and ``leader``."""
    weights = members.groupBy("leader").agg(F.sum("n").alias("weight"))
    count = F.ceil(F.col("weight") / GROUP_SHINGLES).cast("int")
    block = F.pmod(F.xxhash64("id"), F.col("count")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("count") - 1), lambda o: (o != F.col("block")) | (F.col("count") == 1))
    dealt = members.join(weights.select("leader", count.alias("count")), "leader").withColumn("block", block) \
        .withColumn("other", F.explode(others)) \
        .select("leader", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id")

    def link(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by("id")
        lists = group["shingles"].combine_chunks()
        found = links_within(group["id"].to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]),
                             lists.flatten().to_numpy(), min_percent)
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    return dealt.join(sets, "id").groupBy("leader", "low", "high").applyInArrow(link, "a bigint, b bigint")


def guess_wanted(rows: DataFrame, id: str, wanted: DataFrame, name: str) -> DataFrame:
    """``rows`` with a column ``name``: true if ``id`` is in the only column of ``wanted``, false for most others.

    Each wanted id sets one bit of a bitmap, so ``rows`` are told apart where they are.
    """
    bit = lambda column: F.pmod(F.xxhash64(column), F.lit(ID_BITS)) + 1
    held, at = fresh(rows, "_held"), F.bitmap_bit_position(bit(F.col(id)))
    # Dealt by part of the bitmap first: otherwise every task would make parts of full size.
    parts = wanted.select(bit(F.col(wanted.columns[0])).alias("bit")) \
        .select(F.bitmap_bucket_number("bit").alias("part"), F.bitmap_bit_position("bit").alias("at")) \
        .repartition("part").groupBy("part").agg(F.bitmap_construct_agg("at").alias("bits")) \
        .select(F.struct("part", "bits").alias(held))
    byte = F.conv(F.hex(F.substring(F.col(f"{held}.bits"), (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(parts), F.bitmap_bucket_number(bit(F.col(id))) == F.col(f"{held}.part"), "left") \
        .withColumn(name, F.col(id).isNotNull() & F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))) \
        .drop(held)


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text",
                    min_percent: int = MIN_PERCENT) -> DataFrame:
    """``id``, its set's size ``n_shingles``, its component's smallest id, and whether it is that one."""
    each = docs.where(F.col(id).isNotNull()).select(F.col(id).alias("id"), sketch(F.col(text)).alias("s"))
    each = checkpointed(each.groupBy("id").agg(F.max("s").alias("s")).select("id", "s.*"))
    full = each.where("n > 0")
    classes = full.groupBy("n", "a", "b").agg(F.min(F.struct("id", "keys")).alias("first")) \
        .select("n", "a", "b", "first.*")
    keyed = classes.select("id", F.explode("keys").alias("key"))
    leaders = keyed.groupBy("key").agg(F.min("id").alias("leader"))
    # A leader is a member of its group if others are.
    met = keyed.join(leaders, "key").where("leader < id").select("leader", F.explode(F.array("leader", "id")).alias("id"))
    members = checkpointed(met.distinct().join(full.select("id", "n"), "id").select("leader", "id", "n"))

    wanted = members.select("id").distinct()
    texts = guess_wanted(docs.select(F.col(id).alias("id"), F.col(text).alias("text")), "id", wanted, "wanted") \
        .where("wanted").join(wanted, "id")
    sets = texts.select("id", shingle_hashes(F.col("text")).alias("shingles")) \
        .groupBy("id").agg(F.max_by("shingles", F.size("shingles")).alias("shingles"))
    labels = components(_group_links(members, sets, min_percent))

    of_class = classes.select("n", "a", "b", F.col("id").alias("class")).join(
        labels, F.col("class") == F.col("id"), "left") \
        .select("n", "a", "b", F.coalesce("component", "class").alias("component"))
    return each.select("id", "n", "a", "b").join(of_class, ["n", "a", "b"], "left").select(
        F.col("id").alias(id), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")) \
        .withColumn("kept", F.col(id) == F.col("component_id"))


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each group, with its columns unchanged; rows without an id stay.

    Rows with equal ids and texts are one document, of which one row stays.  Different texts
    under one id are documents of their own.  They are told apart by a 64-bit hash.
    """
    key, changed, gone = fresh(docs, "_document"), fresh(docs, "_changed"), fresh(docs, "_gone")
    keyed = docs.withColumn(key, F.when(F.col(id).isNotNull(), F.xxhash64(F.col(id), F.col(text))))
    each = checkpointed(keyed.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key"))
                        .agg(F.min(id).alias("id"), F.count(F.lit(1)).alias("rows")))
    found = near_duplicates(keyed, key, text, **options).select(F.col(key).alias("key"), "component_id")
    kept = found.join(each, "key").groupBy("component_id").agg(F.min(F.struct("id", "key")).alias("first")) \
        .select("first.key", F.lit(True).alias("kept"))
    # Documents of which some row goes; all other rows stay as they are.
    cut = checkpointed(each.join(kept, "key", "left").where("kept is null or rows > 1").select("key", "kept"))
    rows = guess_wanted(keyed, key, cut.select("key"), changed)
    left = rows.where(changed).join(cut.where("kept is null").select(F.col("key").alias(gone)),
                                    F.col(key) == F.col(gone), "left_anti")
    if not cut.where("kept").isEmpty():
        left = left.dropDuplicates([key])
    return rows.where(~F.col(changed)).unionByName(left).drop(key, changed)
