"""Near-duplicate groups by SimHash fingerprints within a few differing bits.

A fingerprint has one bit per position: set when over half of a text's shingle hashes have it set.
Finding all pairs of fingerprints at most ``distance`` bits apart uses the generalised pigeonhole
principle.  The 64 bits are cut into ``m`` partitions with thresholds t_1..t_m (-1 or more) that sum
to ``distance - m + 1``; any pair within ``distance`` then agrees within t_i bits in some partition i.

* Correlated bits are grouped into the same partition, from one 64 x 64 table of agreement counts
  summed over all fingerprints, so partitions differ in how selective they are.
* The number of partitions and their unequal thresholds come from dynamic programming over the
  estimated number of probes and candidates at the measured number of fingerprints.  Few
  fingerprints get four narrow exact partitions; as they grow, wider partitions with probed
  neighbours take over, so that candidates do not outgrow the input.
* Candidates meet in buckets that arrive sorted in each task and are verified there by popcount.
  Only links leave a bucket, and from a large bucket only links that span its groups.  A bucket
  above ``BUCKET_ROWS`` rows is cut into slices that meet pairwise, each pair in its own group.

Equal fingerprints are collapsed first, so a group of copies of any size is one row in the search.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navline.llm.common import spread
from navline.llm.components import connected_components

BITS = 64
#: Rows of one bucket above which it is cut into slices.
BUCKET_ROWS = 16_384
#: Buckets up to this many rows are compared by shifting the sorted rows against themselves.
SHORT = 32
#: Relative cost of shuffling one probe and of comparing one candidate pair.
PROBE_COST, PAIR_COST = 1.0, 0.004

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def text_fingerprint(text: str | None, shingle: int, seed: int) -> int:
    """The unsigned 64-bit fingerprint of one text; 0 without words."""
    parts = (text or "").encode().translate(_LOWER).split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(w) + 1 for w in parts]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle, len(parts)) - 1
    first, last = starts[: len(parts) - span].tolist(), ends[span:].tolist()
    digest, total = xxhash.xxh64_intdigest, np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(first), 65_536):
        hashes = [digest(joined[s:e], seed) for s, e in zip(first[i : i + 65_536], last[i : i + 65_536])]
        total += np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(first)).view(">u8")[0])


def fingerprints(text: Column, shingle: int = 3, seed: int = 42) -> Column:
    """SimHash of ``text`` as a signed long: A-Z lower-cased, words between white space, XXH64 of word shingles."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        out = np.array([text_fingerprint(t, shingle, seed) for t in texts], dtype=np.uint64)
        return pd.Series(out.view(np.int64))

    return of(text)


def _agreement(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros((BITS + 1, BITS + 1))
    for batch in batches:
        raw = batch["fp"].to_numpy(dtype=np.int64).astype(">i8").view(np.uint8)
        signs = np.unpackbits(raw).reshape(-1, BITS)[:, ::-1].astype(np.float32) * 2 - 1
        signs = np.hstack([signs, np.ones((len(signs), 1), dtype=np.float32)])
        total += signs.T @ signs
    yield pd.DataFrame({"cell": np.arange((BITS + 1) ** 2), "total": total.ravel()})


def bit_statistics(distinct: DataFrame, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Over all fingerprints: the covariance of every two bits taken as +1 and -1, and the mean of every bit."""
    cells = distinct.select("fp").mapInPandas(_agreement, "cell long, total double").groupBy("cell").agg(F.sum("total"))
    table = np.zeros((BITS + 1) ** 2)
    for cell, total in cells.collect():
        table[cell] = total / max(count, 1)
    table = table.reshape(BITS + 1, BITS + 1)
    mean = table[BITS, :BITS]
    return table[:BITS, :BITS] - np.outer(mean, mean), mean


def group_bits(covariance: np.ndarray, m: int) -> list[list[int]]:
    """``m`` partitions of near-equal width; each grows by the bit that correlates most with those it has."""
    free, strength, out = list(range(BITS)), np.abs(covariance), []
    for i in range(m):
        width = (BITS - sum(map(len, out))) // (m - i)
        part = [max(free, key=lambda b: (strength[b, free].sum(), -b))]
        free.remove(part[0])
        while len(part) < width:
            best = max(free, key=lambda b: (strength[b, part].sum(), -b))
            part.append(best)
            free.remove(best)
        out.append(part)
    return out


def thresholds(parts: list[list[int]], agree: np.ndarray, count: int, distance: int) -> tuple[float, list[int]]:
    """The least cost of thresholds of ``parts`` that keep every pair within ``distance``, and the thresholds.

    ``agree`` has each bit's chance of being equal in two fingerprints; from it follow the expected
    candidates of a partition at each threshold.
    """
    costs = []
    for part in parts:
        differ = np.array([1.0])  # chance of 0, 1, 2 ... differing bits
        for b in part:
            differ = np.convolve(differ, [agree[b], 1 - agree[b]])
        probes = np.cumsum([math.comb(len(part), t) for t in range(distance + 1)])
        pairs = np.cumsum(differ)[: distance + 1] * count / 2
        costs.append([0.0] + [count * (PROBE_COST * probes[t] + PAIR_COST * pairs[t]) for t in range(distance + 1)])
    need = distance + 1  # what t_i + 1 have to sum to
    best = {0: (0.0, [])}
    for cost in costs:
        new: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for step in range(need - used + 1):
                option = (total + cost[step], [*chosen, step - 1])
                new[used + step] = min(new.get(used + step, (math.inf, [])), option)
        best = new
    return best[need]


def plan_search(covariance: np.ndarray, mean: np.ndarray, count: int, distance: int) -> list[tuple[int, int]]:
    """(mask, flip) of every key under which a fingerprint is filed: its bits under ``mask``, xor ``flip``."""
    options = []
    for m in range(1, distance + 2):
        parts = group_bits(covariance, m)
        options.append((*thresholds(parts, (1 + mean**2) / 2, count, distance), parts))
    _, limits, parts = min(options, key=lambda x: x[0])
    keys = []
    for part, limit in zip(parts, limits):
        mask = sum(1 << b for b in part)
        for size in range(limit + 1):
            keys += [(mask, sum(1 << b for b in flips)) for flips in itertools.combinations(part, size)]
    return keys


def spanning_links(fps: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all pairs within ``distance`` do, fewer than there are fingerprints."""
    root = np.arange(len(fps))
    step = max(1, 4_000_000 // len(fps))
    for i in range(0, len(fps), step):
        near = np.bitwise_count(fps[i : i + step, None] ^ fps[None, i:]) <= distance
        a, b = np.nonzero(near)
        a, b = root[a + i], root[b + i]
        while (open_ := a != b).any():
            a, b = a[open_], b[open_]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (up := root[root] != root).any():
                root = np.where(up, root[root], root)
            a, b = root[a], root[b]
    own = np.flatnonzero(root != np.arange(len(fps)))
    return fps[own], fps[root[own]]


def bucket_links(bucket: np.ndarray, fps: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within buckets; ``bucket`` numbers the bucket of each row, in order."""
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    lengths = np.diff(np.append(starts, len(fps)))
    found = []
    short = np.repeat(lengths <= SHORT, lengths)
    own, ids = fps[short], bucket[short]
    for shift in range(1, SHORT):
        same = np.flatnonzero(ids[shift:] == ids[:-shift])
        if not len(same):
            break
        x, y = own[same], own[same + shift]
        near = (np.bitwise_count(x ^ y) <= distance) & (x != y)
        found.append((x[near], y[near]))
    for k in np.flatnonzero(lengths > SHORT):
        found.append(spanning_links(np.unique(fps[starts[k] : starts[k] + lengths[k]]), distance))
    return tuple(np.concatenate([f[side] for f in found]) if found else fps[:0] for side in (0, 1))


def _linker(distance: int):
    names = ["mask", "key", "one", "two"]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in itertools.chain(batches, [None]):
            frame = rest if batch is None else batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if frame is None or not len(frame):
                continue
            keys = frame[names].to_numpy(dtype=np.int64)
            bucket = np.concatenate([[0], np.cumsum((keys[1:] != keys[:-1]).any(axis=1))])
            cut = len(frame) if batch is None else int(np.searchsorted(bucket, bucket[-1]))
            rest = frame.iloc[cut:].reset_index(drop=True)
            if cut:
                fps = frame["fp"].to_numpy(dtype=np.int64)[:cut].view(np.uint64)
                a, b = bucket_links(bucket[:cut], fps, distance)
                yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return link


def fingerprint_links(distinct: DataFrame, distance: int = 3) -> DataFrame:
    """(a, b): links between fingerprints (column ``fp``, distinct longs) that connect exactly those that
    chains of pairs within ``distance`` differing bits connect."""
    spark = distinct.sparkSession
    count = distinct.count()
    keys = plan_search(*bit_statistics(distinct, count), max(count, 1), distance)  # for no rows all plans cost nothing
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    filed = F.array(*[F.struct(F.lit(signed(m)).alias("mask"), F.lit(signed(f)).alias("flip")) for m, f in keys])
    rows = distinct.select("fp", F.explode(filed).alias("k")).select(
        "fp", F.col("k.mask").alias("mask"), F.col("fp").bitwiseAND(F.col("k.mask")).bitwiseXOR(F.col("k.flip")).alias("key")
    )
    # At most rows / BUCKET_ROWS buckets can be this large, which bounds the broadcast table.
    large = (
        rows.groupBy("mask", "key").count().where(F.col("count") > BUCKET_ROWS)
        .select("mask", "key", F.ceil(F.col("count") / BUCKET_ROWS).cast("int").alias("slices"))
    )
    own = F.pmod(F.xxhash64("fp"), F.col("slices")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("slices") - 1), lambda s: s != F.col("own"))
    sliced = (
        rows.join(F.broadcast(large), ["mask", "key"], "left")
        .withColumn("own", F.coalesce(own, F.lit(0)))
        .withColumn("other", F.explode(F.when(F.col("slices") > 1, others).otherwise(F.array("own"))))
        .select("mask", "key", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "fp")
    )
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = ["mask", "key", "one", "two"]
    return (
        sliced.repartition(tasks, *order).sortWithinPartitions(*order)
        .mapInPandas(_linker(distance), "a long, b long")
    )


def _linked_fingerprints(prints: DataFrame, distance: int) -> tuple[DataFrame, DataFrame]:
    """(fp, first_id) for every fingerprint of ``prints``, and (node, component) for those with a near one."""
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    return distinct, connected_components(fingerprint_links(distinct, distance))


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3, seed: int = 42
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is 16 lower-case hex digits.  ``component_id`` is the smallest doc_id reachable over
    links of at most ``distance`` differing bits, the row's own included.  A NULL or wordless text has
    fingerprint zero and links like any other; a text shorter than a shingle is one shingle.  Repeated
    rows each keep their row.  A NULL doc_id keeps its row and counts as larger than any other, so
    component_id is NULL only where no row of the group has an id.  An empty table gives no rows.
    """
    prints = docs.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text), shingle, seed).alias("fp")).checkpoint()
    distinct, nodes = _linked_fingerprints(prints, distance)
    linked = distinct.join(nodes, distinct.fp == nodes.node).select("fp", "component", "first_id")
    least = linked.groupBy("component").agg(F.min("first_id").alias("least_id"))
    moved = linked.join(least, "component").select("fp", "least_id")
    named = distinct.join(moved, "fp", "left").select("fp", F.coalesce("least_id", "first_id").alias("component_id"))
    return prints.join(spread(named), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3, seed: int = 42
) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group only the row with the smallest doc_id.

    Columns stay as they are.  Where that doc_id repeats within the group, one of its rows stays; rows of other
    groups stay whether or not they share it.  A row without a doc_id stays only if no row of its group has one.
    """
    rows = docs.select(
        F.struct("*").alias("_row"), F.col(doc_id).alias("_id"), fingerprints(F.col(text), shingle, seed).alias("_fp")
    )
    distinct, nodes = _linked_fingerprints(rows.select(F.col("_id").alias("doc_id"), F.col("_fp").alias("fp")), distance)
    grouped = distinct.join(nodes, distinct.fp == nodes.node, "left").withColumn("group", F.coalesce("component", "fp"))
    first = F.min(F.struct(F.col("first_id").isNull().alias("unknown"), "first_id", "fp"))
    chosen = grouped.groupBy("group").agg(first.alias("c")).select("c.*")
    kept = rows.join(chosen, F.col("_id").eqNullSafe(F.col("first_id")) & (F.col("_fp") == F.col("fp")), "left_semi")
    return kept.dropDuplicates(["_id", "_fp"]).select("_row.*")
