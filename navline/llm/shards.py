"""Shards of near-equal bytes from a k-d tree over document metadata.

Every document is a point: its source, its language and the logarithm of its size.  A node that has to
hold k shards is split along its widest dimension at the weighted quantile that leaves k // 2 shards' worth
of bytes on the left.  Documents of one value, one huge source say, are ordered by the checksum of their
text and then by a number drawn for each row, so any node can be split, even one of equal rows, and equal texts
stay together unless the cut falls among them.  Rows are written with their numbers first, so a task that runs again
finds the same ones.

A quantile is found by radix search: sums of bytes by the next sixteen bits of the sort key, for all
nodes at once.  Each pass moves at most 65,536 sums a node and brings one row a node to the driver.
The tree itself is a few dozen numbers, so it places rows without any shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navline.llm.common import carry, let, uncarry, written

DIGITS = (47, 31, 15, 0)  # shifts of the parts of a 63-bit sort key: coordinate, checksum (2), drawn number
ROWS_PER_SLOT_GROUP = 50_000
SEED = 17  # of the numbers that order equal texts


@dataclass(frozen=True)
class Split:
    """Rows of ``node`` whose key in dimension ``dim`` is ``cut`` or more go to the node ``right``."""

    node: int
    right: int
    dim: int
    cut: int


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text plus eight for its length field; eight for NULL."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def text_checksum(text: Column) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def _keys(source: Column, lang: Column) -> list[Column]:
    """A 63-bit sort key for each dimension: its coordinate, then ``text_crc32`` and ``drawn``."""
    code = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << 16))
    size = F.least(F.lit(65_535), F.floor(F.log2(F.col("size").cast("double")) * 2048)).cast("long")
    rest = F.shiftleft("text_crc32", 15).bitwiseOR(F.col("drawn"))
    return [F.shiftleft(c.cast("long"), 47).bitwiseOR(rest) for c in (code(source), code(lang), size)]


def _node(splits: list[Split], keys: Column) -> Column:
    """The node of a row with these ``keys``: each level of the tree moves it right or leaves it."""
    level, depth = {}, {0: 0}
    for s in splits:
        level.setdefault(depth[s.node], []).append(s)
        depth[s.node] = depth[s.right] = depth[s.node] + 1

    def moved(own: list[Split]):
        def step(node: Column) -> Column:
            out = node
            for s in own:
                out = F.when((node == s.node) & (keys[s.dim] >= s.cut), F.lit(s.right)).otherwise(out)
            return out

        return step

    node = F.lit(0)
    for _, own in sorted(level.items()):
        node = let(node, moved(own))
    return node


def fit_tree(points: DataFrame, shards: int) -> list[Split]:
    """Splits that cut ``points`` (size long, keys array of long) into ``shards`` parts of near-equal size."""
    leaves, splits, dims = {0: shards}, [], 3
    whole = None
    while any(k > 1 for k in leaves.values()):
        placed = points.withColumn("node", _node(splits, F.col("keys")))
        spans = [F.max(F.shiftright(F.col("keys")[d], 47)) - F.min(F.shiftright(F.col("keys")[d], 47)) for d in range(dims)]
        found = {r[0]: r[1:] for r in placed.groupBy("node").agg(F.sum("size"), *spans).collect()}
        whole = whole or [max(1, x) for x in found.get(0, (0, 1, 1, 1))[1:]]
        open_ = {}
        for node, k in leaves.items():
            if k > 1:
                total, *span = found.get(node, (0, *[0] * dims))
                widest = max(range(dims), key=lambda d: (span[d] / whole[d], -d))
                open_[node] = [widest, total * (k // 2) / k, 0, total / k]  # dimension, bytes wanted left, key prefix, a shard
        for place, shift in enumerate(DIGITS):
            above = DIGITS[place - 1] if place else 63
            wide = above - shift
            key = F.lit(None).cast("long")
            prefix = F.lit(None).cast("long")
            wanted = F.lit(None).cast("double")
            for node, (dim, want, start, _) in open_.items():
                at = F.col("node") == node
                key = F.when(at, F.col("keys")[dim]).otherwise(key)
                prefix = F.when(at, F.lit(start >> above)).otherwise(prefix)
                wanted = F.when(at, F.lit(float(want))).otherwise(wanted)
            sums = (
                placed.withColumn("key", key).where(F.shiftright("key", above) == prefix)
                .groupBy("node", F.shiftright("key", shift).bitwiseAND(F.lit((1 << wide) - 1)).alias("digit"))
                .agg(F.sum("size").alias("bytes"))
            )
            upto = F.sum("bytes").over(Window.partitionBy("node").orderBy("digit"))
            first = (
                sums.withColumn("upto", upto).where(F.col("upto") >= wanted).groupBy("node")
                .agg(F.min(F.struct("digit", "upto", "bytes")).alias("at"))
            )
            for node, (digit, upto_, held) in first.collect():
                dim, want, start, shard = open_[node]
                before = upto_ - held
                start += digit << shift
                if not shift and want - before > upto_ - want:
                    start += 1  # the nearer side of the last group of rows with one key
                open_[node] = [dim, want - before, start, shard]
        for node, (dim, _, cut, _) in open_.items():
            k = leaves[node]
            right = node + k // 2
            splits.append(Split(node, right, dim, cut))
            leaves[node], leaves[right] = k // 2, k - k // 2
    return splits


def shard_documents(
    docs: DataFrame, shards: int = 24, doc_id: str = "doc_id", text: str = "text", source: str = "source", lang: str = "lang"
) -> DataFrame:
    """``docs`` with size, text_crc32, shard and slot.

    Every row gets a shard from 0 to ``shards`` - 1 such that their sums of ``size`` are near equal, and a
    slot, gapless from 0 within its shard.  NULL texts weigh eight bytes; NULL sources and languages are
    values like others.  Repeated rows count each time.  Shards stay empty only where there are fewer rows
    than shards.  Columns of ``docs`` named like a result are replaced.
    """
    rows = docs.select(
        carry(docs, "_row", ("size", "text_crc32", "shard", "slot")),
        F.col(doc_id).alias("_id"), F.col(source).alias("_source"), F.col(lang).alias("_lang"),
        text_size(F.col(text)).alias("size"), text_checksum(F.col(text)).alias("text_crc32"),
        F.floor(F.rand(SEED) * (1 << 15)).alias("drawn"),
    )
    rows = written(rows.withColumn("keys", F.array(*_keys(F.col("_source"), F.col("_lang")))).drop("_source", "_lang"))
    splits = fit_tree(rows.select("size", "keys"), shards)
    placed = rows.withColumn("shard", let(F.col("keys"), lambda k: _node(splits, k)).cast("int"))
    return uncarry(number_rows(placed, rows.count()), "_row", "size", "text_crc32", "shard", "slot")


def number_rows(placed: DataFrame, rows: int) -> DataFrame:
    """``placed`` with ``slot``, gapless within ``shard``: counted per group of rows, then within each group."""
    groups = max(1, rows // ROWS_PER_SLOT_GROUP)
    grouped = placed.withColumn("_group", F.pmod(F.xxhash64("_id", "text_crc32", "drawn"), F.lit(groups)))
    earlier = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped.groupBy("shard", "_group").agg(F.count(F.lit(1)).alias("_n")).select(
        "shard", "_group", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")
    )
    within = F.row_number().over(Window.partitionBy("shard", "_group").orderBy("_id", "text_crc32", "drawn")) - 1
    return grouped.withColumn("_within", within).join(starts, ["shard", "_group"]).withColumn(
        "slot", (F.col("_start") + F.col("_within")).cast("long")
    )
