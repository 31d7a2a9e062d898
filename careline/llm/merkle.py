"""Merkle manifest of a dataset: a root for each group of rows, one over all, and a proof for every row.

The rows of a group, in order, are the leaves of its tree.  While there are several nodes,
every ``FANOUT`` neighbours become one: the SHA-256 of their digests put together.  The
groups' roots, in order of the groups, are the leaves of one more tree over the whole.

Leaves are numbered by prefix sums over sorted partitions and dealt out in aligned blocks.
A block builds its own part of the tree.  Above that, blocks exchange roots in rounds like a
butterfly network: in round *r*, the up to ``FANOUT`` blocks that lie ``FANOUT ** r`` apart
under one ancestor swap the roots they have by then, and each hashes the ancestor for
itself.  So every block ends up with all upper levels of its proofs, no exchange has more
than ``FANOUT`` members, and nothing has to be sent down again.  Where the last part of a
tree has fewer blocks than those it meets, each stands in for several.

A proof lists for each level what stands left and right of the node among those hashed
with it.  ``fold`` computes a root from a digest and a proof.

Defined results: a null group is one of its own and comes first; rows with null or equal
ids are leaves, too, ordered by digest; a group with one row has that row's digest as root;
an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careline.llm.columns import checkpointed

FANOUT = 8
#: Levels of the tree that a block builds by itself.
BLOCK_LEVELS = 3

_PROOF = "array<struct<left:string,right:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values: each its length in bytes, a colon and itself, or ``-`` if null."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def fold(digest: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, digest, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def proof_text(proof: Column) -> Column:
    """All digests of a proof, level by level, from left to right."""
    return joined(F.transform(proof, lambda level: F.concat(level["left"], level["right"])))


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with each one's ``place`` in its ``tree`` and the number of ``leaves`` there."""
    ordered = checkpointed(rows.repartitionByRange("tree", "order", "digest").sortWithinPartitions("tree", "order", "digest"))
    # Within a stored partition, these numbers go up one by one.
    at = ordered.withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()})
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = at.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows")).select(
        F.col("tree").alias("of_tree"), F.col("part").alias("of_part"), F.sum("rows").over(Window.partitionBy("tree")).alias("leaves"),
        (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return at.join(starts, (F.col("part") == F.col("of_part")) & F.col("tree").eqNullSafe(F.col("of_tree"))) \
        .withColumn("place", F.col("place") + F.col("shift")).drop("part", "of_part", "of_tree", "shift")


def _nodes(level: int, fanout: int) -> Column:
    """Number of nodes of the tree at a level."""
    return F.ceil(F.col("leaves") / F.lit(fanout ** level))


def _runs(nodes: Column, fanout: int) -> Column:
    """Nodes in lists of those that are hashed together."""
    firsts = F.sequence(F.lit(1), F.size(nodes), F.lit(fanout))
    return F.transform(firsts, lambda i: F.slice(nodes, i, fanout))


def _beside(run: Column, place: Column) -> Column:
    """What stands left and right of a node, counted from 0, in its list."""
    return F.struct(joined(F.slice(run, F.lit(1), place)).alias("left"),
                    joined(F.slice(run, place + 2, F.size(run))).alias("right"))


def _exchange(blocks: DataFrame, step: int, level: int, fanout: int) -> DataFrame:
    """One round: blocks with ``root`` and ``proof`` up to ``level`` get both one level higher."""
    node, lane = F.floor(F.col("block") / step), F.col("block") % step
    several = _nodes(level, fanout) > 1
    # The last node may have fewer blocks than there are lanes; they serve the others in turn.
    width = F.col("blocks") - node * step
    lanes = F.when(several & (width < step), F.sequence(lane, F.lit(step - 1), width)).otherwise(F.array(lane))
    sent = blocks.withColumns({"lane": F.explode(lanes), "node": node})
    group = Window.partitionBy("tree", "lane", F.floor(F.col("node") / fanout))
    met = sent.withColumn("met", F.transform(
        F.array_sort(F.collect_list(F.struct("node", "root")).over(group)), lambda x: x["root"]))
    own = met.where(F.col("lane") == F.col("block") % step)
    place = (F.col("node") % fanout).cast("int")
    return own.withColumns({
        "proof": F.when(several, F.concat("proof", F.array(_beside(F.col("met"), place)))).otherwise(F.col("proof")),
        "root": F.when(several, F.sha2(joined(F.col("met")), 256)).otherwise(F.col("root")),
    }).drop("lane", "node", "met")


def _build(leaves: DataFrame, fanout: int, block_levels: int) -> tuple[DataFrame, DataFrame]:
    """Blocks of leaves (``tree``, ``order``, ``digest``, ``row``) with their own levels, and what lies above each."""
    placed = _numbered(leaves).withColumn("block", F.floor(F.col("place") / fanout ** block_levels))
    blocks = placed.groupBy("tree", "leaves", "block").agg(
        F.array_sort(F.collect_list(F.struct("place", "digest", "row"))).alias("rows"))
    blocks = blocks.withColumn("root", F.transform("rows", lambda r: r["digest"]))
    for k in range(block_levels):
        name = f"level_{k}"
        blocks = blocks.withColumn(name, _runs(F.col("root"), fanout)).withColumn("root", F.when(
            _nodes(k, fanout) > 1, F.transform(name, lambda run: F.sha2(joined(run), 256))).otherwise(F.col("root")))
    blocks = checkpointed(blocks.withColumn("root", F.element_at("root", 1)))

    count = _nodes(block_levels, fanout)
    above = blocks.select("tree", "leaves", "block", "root", F.array().cast(_PROOF).alias("proof"), count.alias("blocks"))
    most, step, level = blocks.agg(F.max(count)).first()[0] or 0, 1, block_levels
    while step < most:
        above = _exchange(above, step, level, fanout)
        step, level = step * fanout, level + 1
    return blocks.drop("root"), above.drop("leaves", "blocks")


def _finish(blocks: DataFrame, above: DataFrame, fanout: int, block_levels: int) -> DataFrame:
    """Each leaf's ``row`` and ``proof``, with the other columns of ``above``."""
    above = above.withColumnsRenamed({"tree": "of_tree", "block": "of_block", "proof": "upper"})
    met = blocks.join(above, F.col("tree").eqNullSafe(F.col("of_tree")) & (F.col("block") == F.col("of_block")))

    def proof(place: Column) -> Column:
        own = [F.when(_nodes(k, fanout) > 1, F.array(_beside(
            F.element_at(f"level_{k}", (F.floor(place / fanout ** (k + 1)) + 1).cast("int")),
            (F.floor(place / fanout ** k) % fanout).cast("int")))).otherwise(F.array().cast(_PROOF))
            for k in range(block_levels)]
        return F.concat(*own, F.col("upper"))

    each = F.transform("rows", lambda r: F.struct(
        r["row"].alias("row"), proof(r["place"] % fanout ** block_levels).alias("proof")))
    kept = [c for c in above.columns if c not in ("of_tree", "of_block", "upper")]
    return met.select(*kept, F.inline(each))


def prove(rows: DataFrame, digest: str = "leaf", group: str = "lang", order: str = "doc_id",
          fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``rows`` with the root of their group, ``subroot``, that of all, ``root``, and the ``proof`` up to it.

    Rows travel whole, so select only what is needed besides the digest.
    """
    columns = [F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("subroot", "root", "proof")]
    leaves = rows.select(F.col(group).alias("tree"), F.col(order).alias("order"), F.col(digest).alias("digest"),
                         F.struct(*columns).alias("row"))
    blocks, above = _build(leaves, fanout, block_levels)
    roots = above.where("block = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("order"), F.col("root").alias("digest"),
                                            F.struct(F.col("tree").alias("group")).alias("row"))
    whole = _finish(*_build(roots, fanout, block_levels), fanout, block_levels).select(
        "row.group", F.col("root").alias("whole"), F.col("proof").alias("over"))
    above = above.join(whole, F.col("tree").eqNullSafe(F.col("group"))).select(
        "tree", "block", F.col("root").alias("subroot"), F.col("whole").alias("root"), F.concat("proof", "over").alias("proof"))
    return _finish(blocks, above, fanout, block_levels).select("row.*", "subroot", "root", "proof")
