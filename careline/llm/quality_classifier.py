"""Quality classifier trained on two views of a document that teach each other.

One view is the text: which words occur, and how much of it is symbols, capitals or
repetition.  The other is what is known about the page: source, language and length.  Each
view has its own logistic classifier.  Both start from the labelled documents.  In every
round, each classifier labels documents without a label that it is sure of, and the *other*
one learns from them, too.  At the end, labelled documents that were held back calibrate
the two scores and weigh them into one probability.

Training uses bounded samples: ``labelled`` documents with a label and ``unlabelled``
without, chosen by a hash of their id.  All documents are scored.

Defined results: a null text is empty; metadata may be null, which counts as a value of its
own; repeated rows each get a score; rows with a null label are taken as unlabelled; without
both kinds of labels every document gets the share of good ones (one half if there are no
labels); a column named like the result is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careline.llm.words import ALPHANUMERIC, BETWEEN_SPACES, BYTE_VALUES, LOWER, blocks, find_words, run_hashes

LABELLED, UNLABELLED = 15_000, 5_000
ROUNDS, SURE = 3, 0.97
WORD_BITS = 18
STEPS, PENALTY = 150, 0.3
#: Standard deviations by which a feature's share of good documents must differ from the usual.
CLEAR = 3.0

#: Shares of a text that are cut into levels: symbols, capitals, repeated words, words per line.
_SHAPES, _LEVELS = 4, 16
TEXT_FEATURES = (1 << WORD_BITS) + _SHAPES * _LEVELS
META_FEATURES = 1 << 12

_SYMBOL = np.array([chr(b) in "#*$%&|<>!{}=\\^~" for b in range(256)])
_CAPITAL = np.array([65 <= b <= 90 for b in range(256)])


def _totals(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(mask)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _text_features(texts: pa.Array):
    """For each block of texts, the features that each text has, end to end, and where they begin."""
    for block in blocks(texts):
        data = LOWER[block.data]
        words = find_words(data, block.offsets, ALPHANUMERIC)
        hashes = run_hashes(BYTE_VALUES[data], words.starts, words.ends) >> np.uint64(64 - WORD_BITS)
        hashes = hashes.astype(np.int32)
        for lo, hi in zip(words.first, words.first[1:]):
            hashes[lo:hi].sort()
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        new[words.first[:-1][words.counts() > 0]] = True
        first = np.concatenate([[0], np.cumsum(new)])[words.first]
        count = np.maximum(words.counts(), 1)
        spaced = np.maximum(find_words(data, block.offsets, BETWEEN_SPACES).counts(), 1)
        size = np.maximum(np.diff(block.offsets), 1)
        shares = [_totals(_SYMBOL[block.data], block.offsets) / spaced / 4, _totals(_CAPITAL[block.data], block.offsets) / size,
                  1 - np.diff(first) / count, 1 / (1 + spaced / (1 + _totals(block.data == 10, block.offsets)))]
        shapes = np.stack([(1 << WORD_BITS) + k * _LEVELS + np.minimum((s * _LEVELS).astype(np.int32), _LEVELS - 1)
                           for k, s in enumerate(shares)], 1).astype(np.int32)
        at = np.repeat(first[1:], _SHAPES)
        yield np.insert(hashes[new], at, shapes.reshape(-1)), first + np.arange(len(first)) * _SHAPES


def text_features(text: Column) -> Column:
    def make(texts: pa.Array) -> pa.Array:
        values, offsets, at = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], 0
        for features, first in _text_features(texts):
            values.append(features)
            offsets.append(first[1:] + at)
            at += len(features)
        return pa.ListArray.from_arrays(pa.array(np.concatenate(offsets).astype(np.int32)), pa.array(np.concatenate(values)))

    return F.arrow_udf(make, "array<int>")(text)


def meta_features(columns: list[str], length: Column) -> Column:
    """A feature for each column's value, and one for the length's order of magnitude."""
    named = [F.xxhash64(F.lit(c), F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("\0"))) for c in columns]
    size = F.xxhash64(F.lit("length"), F.floor(2 * F.log2(1 + F.coalesce(length, F.lit(0)))))
    return F.transform(F.array(*named, size), lambda h: F.pmod(h, F.lit(META_FEATURES)).cast("int"))


@dataclass
class Rows:
    """Documents as lists of features, end to end."""

    values: np.ndarray
    first: np.ndarray

    @staticmethod
    def of(column: pa.ChunkedArray) -> Rows:
        lists = pa.concat_arrays([c for c in column.chunks]) if column.num_chunks else pa.array([], column.type)
        return Rows(lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).astype(np.int64))

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def take(self, keep: np.ndarray) -> Rows:
        lengths = np.diff(self.first)
        return Rows(self.values[np.repeat(keep, lengths)], np.concatenate([[0], np.cumsum(lengths[keep])]))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(weights[self.values])])
        return sums[self.first[1:]] - sums[self.first[:-1]]


def _chance(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def fit_logistic(rows: Rows, labels: np.ndarray, importance: np.ndarray, width: int) -> tuple[np.ndarray, float]:
    """Weights and bias, by gradient steps scaled to each feature's past gradients.

    Only features that occur with good and bad documents in clearly uneven shares take part.
    """
    weights, bias, past, past_bias = np.zeros(width), 0.0, np.full(width, 1e-6), 1e-6
    of = rows.rows()
    share = np.average(labels, weights=importance)
    seen = np.bincount(rows.values, importance[of], width)
    uneven = np.abs(np.bincount(rows.values, (importance * (labels - share))[of], width))
    used = uneven > CLEAR * np.sqrt(share * (1 - share) * seen) + 1e-9
    keep = used[rows.values]
    rows, of = Rows(rows.values[keep], np.concatenate([[0], np.cumsum(keep)])[rows.first]), of[keep]
    for _ in range(STEPS):
        miss = importance * (labels - _chance(rows.scores(weights) + bias))
        change = np.bincount(rows.values, miss[of], width) - PENALTY * weights
        past += change**2
        weights += 0.3 * change / np.sqrt(past)
        past_bias += miss.sum()**2
        bias += 0.3 * miss.sum() / np.sqrt(past_bias)
    return weights, bias


@dataclass
class Classifier:
    """Both views' weights, and how their scores add up to log-odds."""

    text: np.ndarray
    meta: np.ndarray
    scale: np.ndarray
    bias: float

    def __call__(self, text: Rows, meta: Rows) -> np.ndarray:
        return _chance(self.scale[0] * text.scores(self.text) + self.scale[1] * meta.scores(self.meta) + self.bias)


def co_train(text: Rows, meta: Rows, labels: np.ndarray, rounds: int = ROUNDS, sure: float = SURE) -> Classifier:
    """Train on documents with labels 0 and 1; -1 stands for none.  Every fifth labelled one only calibrates."""
    known = np.flatnonzero(labels >= 0)
    held = np.zeros(len(labels), bool)
    held[known[::5]] = True
    learned = [np.where(held, -1, labels) for _ in range(2)]
    views, widths, models = (text, meta), (TEXT_FEATURES, META_FEATURES), []
    start = learned[0].copy()
    if len(np.unique(labels[known])) < 2 or len(np.unique(start[start >= 0])) < 2:
        share = min(max(labels[known].mean(), 1e-6), 1 - 1e-6) if len(known) else 0.5
        return Classifier(np.zeros(widths[0]), np.zeros(widths[1]), np.zeros(2), float(np.log(share / (1 - share))))
    for turn in range(rounds + 1):
        models = []
        for rows, width, target in zip(views, widths, learned):
            use = target >= 0
            # What the other view taught counts half as much as a label.
            models.append(fit_logistic(rows.take(use), target[use], np.where(start[use] >= 0, 1.0, 0.5), width))
        if turn == rounds:
            break
        for teacher in (0, 1):
            p = _chance(views[teacher].scores(models[teacher][0]) + models[teacher][1])
            taught = (labels < 0) & ((p >= sure) | (p <= 1 - sure))
            learned[1 - teacher] = np.where(taught, p > 0.5, np.where(labels < 0, -1, start))
    scores = np.stack([v.scores(m[0]) for v, m in zip(views, models)], 1)[held]
    scale, bias = np.array([1.0, 0.0]), models[0][1]
    for _ in range(50):
        p = _chance(scores @ scale + bias)
        x = np.column_stack([scores, np.ones(len(scores))])
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.diag([1.0, 1.0, 1e-3])
        step = np.linalg.solve(bend, x.T @ (labels[held] - p) - np.array([scale[0] - 1, scale[1], 0.0]))
        scale, bias = np.maximum(scale + np.clip(step[:2], -1, 1), 0), bias + float(np.clip(step[2], -1, 1))
    return Classifier(models[0][0], models[1][0], scale, bias)


def fit(docs: DataFrame, labels: DataFrame, good: Column, id: str = "doc_id", text: str = "text",
        metadata: tuple = ("source", "lang"), labelled: int = LABELLED, unlabelled: int = UNLABELLED) -> Classifier:
    """Train on ``labels``, one row per ``id``, in which ``good`` is true, false or null."""
    order = F.xxhash64(F.col(id))
    known = labels.select(F.col(id), good.cast("int").alias("label")).where(F.col(id).isNotNull() & F.col("label").isNotNull()) \
        .groupBy(id).agg(F.min("label").alias("label"))
    others = docs.select(id).join(known, id, "left_anti").where(F.col(id).isNotNull()).distinct()
    chosen = known.orderBy(order, id).limit(labelled).unionByName(
        others.orderBy(order, id).limit(unlabelled).withColumn("label", F.lit(-1)))
    # At most labelled + unlabelled rows.
    rows = docs.select(id, text, *metadata).join(F.broadcast(chosen), id)
    table = rows.select(id, "label", text_features(F.col(text)).alias("t"),
                        meta_features(list(metadata), F.length(text)).alias("m")).toArrow().sort_by(id)
    return co_train(Rows.of(table["t"]), Rows.of(table["m"]), table["label"].to_numpy())


def score(docs: DataFrame, model: Classifier, text: str = "text", metadata: tuple = ("source", "lang"),
          into: str = "quality_score") -> DataFrame:
    """``docs`` with the probability that a document is good."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: pa.Array, metas: pa.Array) -> pa.Array:
        meta, out, row = Rows.of(pa.chunked_array([metas])), [np.zeros(0)], 0
        for values, first in _text_features(texts):
            n = len(first) - 1
            here = np.zeros(len(metas), bool)
            here[row:row + n] = True
            out.append(shared.value(Rows(values, first), meta.take(here)))
            row += n
        return pa.array(np.concatenate(out))

    return docs.withColumn(into, F.arrow_udf(run, "double")(F.col(text), meta_features(list(metadata), F.length(text))))
