"""A Merkle manifest of a dataset: one digest for all rows, and for each row a proof that it belongs to it.

Every row is a leaf.  The leaves of a group, a source say, stand in order; every three nodes in a row are hashed
into their parent until one is left, and the groups' roots are hashed into one root in the same way.  A level is
one aggregate: conditional maxima spread a parent's children over three slot columns, whose concatenation is
hashed.  Leaving out a node's own slot gives its siblings, so the way back down is one join a level with a table
a third its size, by keys that are unique in it.  No group is ever gathered in one task.

Digests are lower-case hexadecimal SHA-256; digests are hashed as that text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navline.llm.common import carry, uncarry, written
from navline.llm.numbering import number_in_order

FANOUT = 3
SLOTS = [f"slot{k}" for k in range(FANOUT)]
STEPS = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in UTF-8 bytes, a colon and the value; a hyphen for NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``proof``; the manifest's root if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings, from the leaf's level up and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), ""), 256)


def _parents(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, pos, n, hash) of trees with several nodes as rows of up to three children: (tree, pos, n, slots)."""
    slot = F.pmod("pos", F.lit(FANOUT))
    spread = [F.max(F.when(slot == k, F.col("hash"))).alias(s) for k, s in enumerate(SLOTS)]
    up = nodes.where("n > 1").withColumn("n", F.expr(f"(n + {FANOUT - 1}) div {FANOUT}"))
    return up.withColumn("slot", slot).groupBy("tree", F.expr(f"pos div {FANOUT}").alias("pos")).agg(F.max("n").alias("n"), *spread)


def _hashed(parents: DataFrame) -> DataFrame:
    return parents.select("tree", "pos", "n", F.sha2(F.concat_ws("", *SLOTS), 256).alias("hash"))


def _levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels above ``nodes``, each kept as a table, and (tree, top) with every tree's root."""
    levels, tops = [], [nodes.where("n = 1")]
    most = nodes.agg(F.max("n")).first()[0] or 1
    while most > 1:
        most = -(-most // FANOUT)
        levels.append(written(_parents(nodes)))
        nodes = _hashed(levels[-1])
        tops.append(nodes.where("n = 1"))
    return levels, reduce(DataFrame.union, [t.select("tree", F.col("hash").alias("top")) for t in tops])


def _with_proofs(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``nodes`` with ``proof`` and ``top``; ``tops`` (tree, top, proof) holds what leads on from each tree's root."""
    placed = None
    for below in [*reversed(levels), nodes]:
        alone = below.where("n = 1").join(tops, "tree")
        if placed is None:
            placed = alone  # every tree has ended by the topmost level
        else:
            slot = F.pmod("pos", F.lit(FANOUT))
            side = lambda keep: F.concat_ws("", *[F.when(keep(F.lit(k), slot), F.col(f"above.{s}")) for k, s in enumerate(SLOTS)])
            step = F.struct(side(lambda k, own: k < own).alias("before"), side(lambda k, own: k > own).alias("after"))
            above = placed.select("tree", F.col("pos").alias("_up"), F.struct(*SLOTS, "proof", "top").alias("above"))
            deep = below.where("n > 1").withColumn("_up", F.expr(f"pos div {FANOUT}")).join(above, ["tree", "_up"])
            deep = deep.withColumn("proof", F.concat(F.array(step), F.col("above.proof"))).withColumn("top", F.col("above.top"))
            placed = deep.select(alone.columns).union(alone)
    return placed


def dataset_manifest(
    rows: DataFrame, values: list[str], tree: str = "source", order: str = "doc_id", keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """The columns ``keep`` of ``rows`` with leaf, subroot, root (strings) and proof (one step of siblings a level).

    ``values`` are hashed into the leaf in that order.  ``tree`` groups the leaves and ``order`` sorts them within a
    group; NULL comes first in both and strings sort by their bytes.  Rows with one ``order`` follow by leaf, so repeated
    rows count each time.  A group of one leaf has that leaf as its root.  No rows give no rows.
    """
    leaves = rows.select(
        carry(rows.select(*keep), "_row", ("leaf", "subroot", "root", "proof")),
        F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("tree"),
        F.col(order).alias("_order"), row_digest(*[F.col(v) for v in values]).alias("hash"),
    )
    leaves = written(number_in_order(leaves, "tree", ["_order", "hash"]))
    levels, subroots = _levels(leaves)
    groups = number_in_order(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("top").alias("hash")), "tree", ["group"])
    groups = written(groups)
    upper, root = _levels(groups)
    found = root.first()
    tops = _with_proofs(groups, upper, root.withColumn("proof", F.array().cast(STEPS)))
    tops = written(tops.select(F.col("group").alias("tree"), F.col("hash").alias("top"), "proof"))
    proven = _with_proofs(leaves, levels, tops)
    top = F.lit(found["top"] if found else None).cast("string")
    return uncarry(proven, "_row", F.col("hash").alias("leaf"), F.col("top").alias("subroot"), top.alias("root"), "proof")
