"""Mixing sources to target weights.

Each source gets a word budget: its weighted share of the whole mix, but at most
``max_epochs`` times its own size, with the excess shared out again among the other
sources.  Within a source, documents are ordered by a hash of their id.  Running word
counts along that order decide what the mix takes: whole passes over the source
first, then documents from the front until the budget is used up exactly; the last
one is taken in part.

The running counts are distributed: every source's hash range is cut into equal
stretches, stretches are summed, and only these sums are accumulated along the whole
source.  A source that holds most of the documents is spread over many tasks.

Defined results: null sources form one source, ordered last; documents without words
are never taken; repeated rows each take their own place; rows with equal ids keep an
order by size, so reruns give equal counts; result columns replace columns of the same
name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careline.llm.columns import WORD, checkpointed, count_words, fresh

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_EPOCHS = 2
#: About so many documents are accumulated by one task.
STRETCH_ROWS = 20_000


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Budgets from one row per source with ``source`` and ``source_size``.

    Weights repeat along the sources in code point order, null last.  With sources in
    the order in which they reach their limit, the common level of words per unit of
    weight is the highest that any of them sees when those before it are at their limit.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int"))
    limit = F.col("source_size") * float(max_epochs)
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), F.asc_nulls_last("source"))
    before = F.coalesce(F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("_weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (
        sizes.withColumns({"_weight": weight, "_limit": limit})
        .withColumn("_all", F.sum("source_size").over(everything) * float(share))
        .withColumn("_level", (F.col("_all") - before) / rest)
        .withColumn("target", F.least("_limit", F.max("_level").over(everything) * F.col("_weight")))
        .select("source", "source_size", "target")
    )


def mix(docs: DataFrame, size: Column, id: str = "doc_id", source: str = "source", seed: int = 0,
        weights: tuple = WEIGHTS, share: float = SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``, all in words."""
    docs = docs.withColumn("size", size.cast("bigint")).drop("source_size", "target", "taken")
    key, part, named = (fresh(docs, n) for n in ("_key", "_part", "_source"))
    sizes = checkpointed(docs.groupBy(F.col(source).alias("source")).agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows")))
    rows = sizes.agg(F.sum("rows")).first()[0] or 0
    bits = max(0, (rows // STRETCH_ROWS).bit_length())
    targets = source_targets(sizes.select("source", "source_size"), weights, share, max_epochs)

    hashed = F.xxhash64(F.lit(seed), F.col(id))
    keyed = docs.withColumn(key, hashed).withColumn(part, F.shiftrightunsigned(F.col(key), 64 - bits)
                                                    if bits else F.lit(0).cast("bigint"))
    along = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (
        keyed.groupBy(F.col(source).alias("source"), F.col(part).alias("part")).agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(along), F.lit(0)))
        .alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select(F.struct("s.source", "s.part", "before", "source_size", "target").alias(named))
    )
    inside = Window.partitionBy(source, part).orderBy(key, id, "size").rowsBetween(Window.unboundedPreceding, -1)
    budget = F.round(F.col("target")).cast("bigint")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - passes * F.col("source_size") - F.col(f"{named}.before") - F.col(key)
    return (
        keyed.withColumn(key, F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(stretches, F.col(source).eqNullSafe(F.col(f"{named}.source")) & (F.col(part) == F.col(f"{named}.part")))
        .withColumns({"source_size": F.col(f"{named}.source_size"), "target": F.col(f"{named}.target")})
        .withColumn("taken", passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left)))
        .drop(key, part, named)
    )


def mixed_documents(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mix itself: one row per pass over a document, the last text cut after the words taken."""
    columns = docs.columns
    counted = mix(docs, count_words(F.col(text)), **options)
    turn = fresh(counted, "_turn")
    rows = counted.where(F.col("taken") > 0).withColumn(
        turn, F.explode(F.sequence(F.lit(0), F.floor((F.col("taken") - 1) / F.col("size")).cast("int"))))
    words = F.least(F.col("size"), F.col("taken") - F.col(turn) * F.col("size")).cast("int")
    pieces = F.regexp_extract_all(F.col(text), F.lit(rf"[\x20\x09-\x0D]*+{WORD}"), F.lit(0))
    cut = F.when(words < F.col("size"), F.array_join(F.slice(pieces, F.lit(1), words), "")).otherwise(F.col(text))
    return rows.select(*[cut.alias(c) if c == text else F.col(f"`{c}`") for c in columns],
                       F.col(turn).alias(fresh(docs, "epoch")))
