"""Byte-level BPE: texts to token ids and back, by a file of merge ranks.

A text is split by a pattern, and each match is encoded on its own.  Its bytes are joined
pair by pair, always the pair with the lowest rank and the leftmost of those.  Where the
pairs of a match lie is kept in a bucket for each rank.  A bitmap in two levels tells which
buckets hold something, so the next rank is found by looking for the first set bit, not by
going through the match again.  Joining a pair changes the pairs beside it; what the
buckets still say about those is skipped when its turn comes.  A match of *n* bytes takes
about *n* steps, however long it is.  Matches are remembered while they are short.

The short matches that some texts bring up for the first time are joined together.  Their
pairs lie in common buckets, one for each run of neighbouring ranks, and a bitmap tells the
first that holds something.  Each match joins the lowest of its pairs there, all matches at once.

Token ids are one binary value per text, each id in four bytes, lowest byte first.

Defined results: a null text is empty and gives no tokens, as does an empty one; strings
that mark special tokens elsewhere are ordinary text; ids outside the vocabulary raise.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from careline.llm.remembered import Remembered

#: Letters and digits that Unicode has had since version 17.  The splits that go with rank
#: files follow version 16, where they are neither.
LATER = ("\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f"
         "\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
         "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
         "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
         "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
         "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
         "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
         "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
         "\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f")

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same split for texts that hold any of the later letters and digits.
_EXACT = rf"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{{L}}--[{LATER}]]+| ?[\p{{N}}--[{LATER}]]+| ?(?:[^\s\p{{L}}\p{{N}}]|[{LATER}])+|\s+(?!\S)|\s+"

#: Ranks in one word of the lower level of the bitmap, as a power of two.
WORD_BITS = 8
WORD_MASK = (1 << WORD_BITS) - 1
#: So many matches are remembered, if they have at most so many characters.
REMEMBERED, SHORT = 250_000, 40
#: Characters of a text that are split at a time.
PART_CHARS = 1 << 20
#: Characters of texts whose new matches are joined together.
TOGETHER_CHARS = 1 << 21
#: So many of them at most, which bounds memory where texts hold few spaces.
TOGETHER = 50_000
#: Ranks in one bucket of matches that are joined together, as a power of two.
BUCKET_BITS = 8
#: The rank of a pair that is no token.
NO_RANK = np.iinfo(np.int32).max


class Coder:
    """Encodes and decodes single texts."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.known = Remembered(lambda match: self.join(match.encode()), REMEMBERED, lambda match: len(match) <= SHORT)
        self.packed = {token: i.to_bytes(4, "little") for token, i in ranks.items()}
        self.words = [0] * ((max(ranks.values()) >> WORD_BITS) + 1)
        self.tokens = {i: token for token, i in ranks.items()}
        # Tokens by the two tokens they can be joined from.  Bytes that are no tokens get numbers behind all ranks.
        self.end = max(ranks.values()) + 1
        numbers = {bytes([b]): self.end + b for b in range(256)} | ranks
        self.bytes = np.array([numbers[bytes([b])] for b in range(256)], np.int32)
        joined = sorted((numbers[token[:k]] << 32 | numbers[token[k:]], i) for token, i in ranks.items()
                        for k in range(1, len(token)) if token[:k] in numbers and token[k:] in numbers)
        self.joined, self.joined_ranks = (np.array(x) for x in zip(*joined, (NO_RANK << 32, NO_RANK)))
        self.split = regex.compile(PATTERN)
        self.split_exactly, self.later = regex.compile(_EXACT, regex.V1), re.compile(f"[{LATER}]")

    def join(self, piece: bytes) -> bytes:
        """The packed ids of one match.  A token is known by the position of its first byte."""
        if piece in self.packed:
            return self.packed[piece]
        rank_of, buckets, words, top, n = self.ranks.get, {}, self.words, 0, len(piece)
        after, before = list(range(1, n + 1)), list(range(-1, n))
        pairs = [rank_of(piece[i:i + 2]) for i in range(n - 1)] + [None]
        changed = range(n - 1)
        while True:
            for i in changed:
                if (rank := pairs[i]) is None:
                    continue
                if rank in buckets:
                    heappush(buckets[rank], i)
                else:
                    buckets[rank] = [i]
                    words[rank >> WORD_BITS] |= 1 << (rank & WORD_MASK)
                    top |= 1 << (rank >> WORD_BITS)
            i = None
            while top and i is None:
                at = (top & -top).bit_length() - 1
                bits = words[at]
                rank = at << WORD_BITS | (bits & -bits).bit_length() - 1
                bucket = buckets[rank]
                i = heappop(bucket)
                if not bucket:
                    del buckets[rank]
                    words[at] = bits = bits & bits - 1
                    if not bits:
                        top &= top - 1
                if pairs[i] != rank:
                    i = None
            if i is None:
                break
            second = after[i]
            end = after[i] = after[second]
            before[end], pairs[second], left = i, None, before[i]
            pairs[i] = rank_of(piece[i:after[end]]) if end < n else None
            if left >= 0:
                pairs[left] = rank_of(piece[left:end])
                changed = (left, i)
            else:
                changed = (i,)
        ids, i = [], 0
        while i < n:
            ids.append(self.packed[piece[i:after[i]]])
            i = after[i]
        return b"".join(ids)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.joined, pairs)
        return np.where(self.joined[at] == pairs, self.joined_ranks[at], NO_RANK)

    def join_all(self, matches: list[str]) -> list[bytes]:
        """What ``join`` gives for each match.  A token is known by the position of its first byte in all of them."""
        pieces = [m.encode() for m in matches]
        several = [p for p in pieces if p not in self.packed]
        if not several:
            return [self.packed[p] for p in pieces]
        sizes = np.array([len(p) for p in several])
        n = int(sizes.sum())
        # The last place stands for what lies before the first match and behind the last.
        owner = np.append(np.repeat(np.arange(len(several), dtype=np.int32), sizes), np.int32(-1))
        tokens = np.append(self.bytes[np.frombuffer(b"".join(several), np.uint8)], np.int32(0))
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        ranks, alive = np.full(n + 1, NO_RANK, np.int32), np.ones(n, bool)
        buckets: dict[int, list[np.ndarray]] = {}
        filled, changed = 0, np.flatnonzero(owner[1:] == owner[:-1])
        ranks[changed] = self.pair_ranks(tokens[changed], tokens[changed + 1])
        while True:
            changed = changed[ranks[changed] != NO_RANK]
            of = ranks[changed] >> BUCKET_BITS
            order = np.argsort(of, kind="stable")
            changed, of = changed[order], of[order]
            cuts = np.flatnonzero(np.append(True, of[1:] != of[:-1])) if len(of) else of
            for bucket, start, end in zip(of[cuts].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(of)]):
                buckets.setdefault(bucket, []).append(changed[start:end])
                filled |= 1 << bucket
            if not filled:
                break
            bucket = (filled & -filled).bit_length() - 1
            filled &= filled - 1
            at = np.concatenate(buckets.pop(bucket))
            at = np.sort(at[ranks[at] >> BUCKET_BITS == bucket])
            at = at[np.append(True, at[1:] != at[:-1])[:len(at)]]
            if not len(at):
                changed = at
                continue
            first = np.flatnonzero(np.append(True, owner[at][1:] != owner[at][:-1]))
            lowest = np.repeat(np.minimum.reduceat(ranks[at], first), np.diff(np.append(first, len(at))))
            i = at[ranks[at] == lowest]
            i = i[np.append(True, owner[i][1:] != owner[i][:-1])]
            second = after[i]
            end, left = after[second], before[i]
            tokens[i], after[i], before[end] = ranks[i], end, i
            alive[second], ranks[second] = False, NO_RANK
            ranks[i] = np.where(owner[end] == owner[i], self.pair_ranks(tokens[i], tokens[end]), NO_RANK)
            inside = owner[left] == owner[i]
            left, right = left[inside], i[inside]
            ranks[left] = self.pair_ranks(tokens[left], tokens[right])
            changed = np.concatenate([at, left])
        ids = tokens[:-1][alive]
        if (ids >= self.end).any():
            raise KeyError("a byte that is no token")
        ends = (4 * np.cumsum(np.bincount(owner[:-1][alive]))).tolist()
        packed = ids.astype("<u4").tobytes()
        found = iter([packed[a:b] for a, b in zip([0, *ends], ends)])
        return [self.packed[p] if p in self.packed else next(found) for p in pieces]

    def matches(self, text: str):
        """The matches of the split pattern, in lists of limited size."""
        split = self.split if text.isascii() or not self.later.search(text) else self.split_exactly
        if len(text) <= PART_CHARS:
            yield split.findall(text)
            return
        part, size = [], 0
        for m in split.finditer(text):
            part.append(m[0])
            size += len(m[0])
            if size >= PART_CHARS:
                yield part
                part, size = [], 0
        yield part

    def encode(self, text: str | None) -> bytes:
        return b"".join(ids for part in self.matches(text or "") for ids in self.encode_parts([part]))

    def encode_parts(self, parts: list[list[str]]) -> list[bytes]:
        """The packed ids of each list of matches."""
        self.known.learn(set().union(*parts), lambda new: (
            ids for first in range(0, len(new), TOGETHER) for ids in self.join_all(new[first:first + TOGETHER])))
        return [b"".join(map(self.known.__getitem__, part)) for part in parts]

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """What ``encode`` gives for each text."""
        parts, size = [], 0
        for text in texts:
            if len(text or "") > PART_CHARS:
                yield from self.encode_parts(parts)
                yield self.encode(text)
                parts, size = [], 0
                continue
            parts += self.matches(text or "")
            size += len(text or "")
            if size >= TOGETHER_CHARS:
                yield from self.encode_parts(parts)
                parts, size = [], 0
        yield from self.encode_parts(parts)

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


@lru_cache(maxsize=2)
def _coder(ranks: bytes) -> Coder:
    """The coder of a rank file's content; a worker makes it once."""
    return Coder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())})


def load_ranks(spark: SparkSession, path: str) -> Broadcast:
    """A file of merge ranks for all tasks.  Such files hold a vocabulary, not data: a few megabytes at most."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(text: Column, ranks: Broadcast) -> Column:
    """The token ids of each text, packed; computed once, however often a query uses them."""

    def run(texts: pa.Array) -> pa.Array:
        coder = _coder(ranks.value)
        return pa.array(coder.encode_all(t.as_py() for t in texts), pa.binary(), size=len(texts))

    return F.arrow_udf(run, "binary").asNondeterministic()(text)


def decode(ids: Column, ranks: Broadcast) -> Column:
    """The bytes that packed token ids stand for."""

    def run(packed: pa.Array) -> pa.Array:
        coder = _coder(ranks.value)
        return pa.array((coder.decode(p.as_py()) for p in packed), pa.binary(), size=len(packed))

    return F.arrow_udf(run, "binary")(ids)


def round_trip(text: Column, ranks: Broadcast) -> Column:
    """The packed ids of each text and the bytes they stand for, in one pass that needs one worker."""

    def run(texts: pa.Array) -> pa.Array:
        coder = _coder(ranks.value)
        ids = pa.array(coder.encode_all(t.as_py() for t in texts), pa.binary(), size=len(texts))
        decoded = pa.array((coder.decode(i.as_py()) for i in ids), pa.binary(), size=len(texts))
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return F.arrow_udf(run, "struct<ids:binary,decoded:binary>").asNondeterministic()(text)
