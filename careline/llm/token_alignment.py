"""How the tokens of two tokenizers correspond in the same texts.

Tokenizer A is a byte-level BPE that joins pairs in the order of their ids (see
``byte_bpe``), and gets each text behind a space; tokenizer B works on pieces and adds that
space itself.  Both so cover the same bytes.  Offsets at which tokens
of both end cut a text into groups, and the two tokens that end there are linked.

Texts are tokenised one by one and aligned many at a time, in arrays: the offsets at which
tokens end, counted through all of them, are intersected, and the groups are written from a
table of the ids' digits.

Of two linked tokens one ends with all the bytes of the other.  So there are no more kinds
of links than tokens have endings, whatever the texts hold: a few hundred thousand for
vocabularies of usual size.  This is what bounds the table of counts that all tasks hold.

Defined results: texts that are null, empty or not kept byte for byte by both tokenizers
have no tokens; strings that mark special tokens elsewhere are ordinary text; repeated rows
each get their own result and count each time.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from careline.llm.byte_bpe import PATTERN, Coder

#: Texts that are aligned at a time.
PART = 200

ALIGNMENT = "struct<n_a:bigint,n_b:bigint,groups:string,links:array<bigint>>"
_ALIGNMENT = pa.struct([("n_a", pa.int64()), ("n_b", pa.int64()), ("groups", pa.string()), ("links", pa.list_(pa.int64()))])


def byte_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if it can be seen, else one from 256 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unseen = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + n): b for n, b in enumerate(unseen)}


class Aligner:
    """Both tokenizers, the bytes of their tokens, and the digits of their ids."""

    def __init__(self, a_file: bytes, b_file: bytes):
        alphabet, vocabulary = byte_alphabet(), json.loads(a_file)["model"]["vocab"]
        ranks = {bytes(map(alphabet.__getitem__, token)): i for token, i in vocabulary.items()}
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_slowly = Coder(ranks)
        self.b = SentencePieceProcessor(model_proto=b_file)
        a_bytes = [self.a_slowly.tokens.get(i, b"") for i in range(max(ranks.values()) + 1)]
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        self.sizes = [np.array([len(t) for t in tokens]) for tokens in (a_bytes, self.b_bytes)]
        numbers = [str(i).encode() for i in range(max(map(len, self.sizes)))]
        self.n_digits = np.array([len(n) for n in numbers])
        # One more place for the mark that follows an id.
        width = len(numbers[-1]) + 1
        self.digits = np.frombuffer(b"".join(n.ljust(width) for n in numbers), np.uint8).reshape(-1, width)

    def write_groups(self, a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The groups as characters, and how many of them each token takes, those of A before those of B in each group.

        Groups end before the tokens ``a_cuts`` and ``b_cuts``; nothing follows the groups ``last``.
        """
        n_a, n_b = (np.diff(cuts, prepend=0) for cuts in (a_cuts, b_cuts))
        ids, marks = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
        ids[np.arange(len(a)) + np.repeat(b_cuts - n_b, n_a)] = a
        ids[np.arange(len(b)) + np.repeat(a_cuts, n_b)] = b
        marks[a_cuts + b_cuts - n_b - 1] = ord("|")
        marks[a_cuts + b_cuts - 1] = ord(";")
        written, sizes = self.digits[ids], self.n_digits[ids]
        written[np.arange(len(ids)), sizes] = marks
        sizes += 1
        sizes[(a_cuts + b_cuts)[last] - 1] -= 1
        return written[np.arange(written.shape[1]) < sizes[:, None]], sizes

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The whole text in tokens of A and of B, none if they do not hold the same bytes."""
        if text:
            try:
                a = self.a.encode_to_numpy(f" {text}")
            except ValueError:
                # The library gives up on white space of about a million characters.
                a = np.frombuffer(self.a_slowly.encode(f" {text}"), "<u4")
            b = self.b.encode(text)
            # The tokens of A always hold all bytes of their text.
            if b"".join(map(self.b_bytes.__getitem__, b)) == f" {text}".encode():
                return a, np.array(b, "<u4")
        return np.zeros(0, "<u4"), np.zeros(0, "<u4")

    def align(self, texts: list[str | None]) -> pa.StructArray:
        """Numbers of tokens, groups and links of some texts."""
        each = [self.tokens(t) for t in texts]
        a, b = (np.concatenate(x) for x in zip(*each))
        n_a, n_b = (np.array([len(x) for x in side]) for side in zip(*each))
        # Both cover the same bytes of every text, so texts end together too.
        _, a_last, b_last = np.intersect1d(*[np.cumsum(sizes[x]) for sizes, x in zip(self.sizes, (a, b))],
                                           assume_unique=True, return_indices=True)
        bounds = np.searchsorted(a_last, np.cumsum(np.append(0, n_a)))
        written, sizes = self.write_groups(a, b, a_last + 1, b_last + 1, bounds[1:][n_a > 0] - 1)
        ends = np.append(0, np.cumsum(sizes))[np.cumsum(np.append(0, n_a + n_b))]
        groups = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(written)).cast(pa.string())
        links = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(a[a_last].astype(np.int64) << 32 | b[b_last]))
        return pa.StructArray.from_arrays([pa.array(n_a), pa.array(n_b), groups, links], fields=list(_ALIGNMENT))


@lru_cache(maxsize=2)
def _aligner(a_file: bytes, b_file: bytes) -> Aligner:
    """One for each worker and pair of tokenizers."""
    return Aligner(a_file, b_file)


def load_tokenizers(spark: SparkSession, a_path: str, b_path: str) -> Broadcast:
    """The two tokenizer files for all tasks: vocabularies of a few megabytes."""
    files = []
    for path in (a_path, b_path):
        with open(path, "rb") as file:
            files.append(file.read())
    return spark.sparkContext.broadcast(tuple(files))


def align(text: Column, tokenizers: Broadcast) -> Column:
    """Of each text, its numbers of tokens, its groups as ``a1,a2|b1;a3|b2``, and one link for each group."""

    def run(texts: pa.Array) -> pa.Array:
        aligner = _aligner(*tokenizers.value)
        parts = [aligner.align(texts[first:first + PART].to_pylist()) for first in range(0, len(texts), PART)]
        return pa.concat_arrays([pa.array([], _ALIGNMENT), *parts])

    return F.arrow_udf(run, ALIGNMENT)(text)


def count_links(links: DataFrame) -> DataFrame:
    """How often each link occurs in a column ``links``, and whether none of its B token occurs more often."""
    counts = links.select(F.explode("links").alias("link")).groupBy("link").count()
    of_token = Window.partitionBy(F.col("link").bitwiseAND(F.lit(0xFFFFFFFF)))
    return counts.withColumn("best", F.col("count") == F.max("count").over(of_token))


def weigh_links(links: Column, counts: DataFrame) -> Column:
    """For each text, the sum of its links' counts and the number of links that are the best of their B token."""
    table = counts.sort("link").toPandas()
    shared = counts.sparkSession.sparkContext.broadcast(
        (table["link"].to_numpy(np.int64), table["count"].to_numpy(np.int64), table["best"].to_numpy(np.int64)))

    def run(lists: pa.Array) -> pa.Array:
        known, count, best = shared.value
        at = np.searchsorted(known, lists.flatten().to_numpy())
        ends = np.cumsum(np.concatenate([[0], lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)]))
        sums = [np.diff(np.concatenate([[0], np.cumsum(x[at])])[ends]) for x in (count, best)]
        return pa.StructArray.from_arrays([pa.array(s, pa.int64()) for s in sums], ["count_sum", "n_best"])

    return F.arrow_udf(run, "struct<count_sum:bigint,n_best:bigint>")(links)
