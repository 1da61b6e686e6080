"""Connected components of a graph held as a table of links.

Alternating star contractions: each pass points every node's larger neighbours at its smallest one,
then its smaller neighbours too.  Every pass is a few joins and map-side-combined aggregates, the
number of passes grows with the logarithm of the longest path, and no group of links is ever
gathered in one task.  Each pass is written to the session's checkpoint folder, so lost executors
cost one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """``links`` (hi > lo): for every node, its larger neighbours are linked to its smallest neighbour or itself."""
    both = links.select(F.col("lo").alias("node"), F.col("hi").alias("other")).union(links.select("hi", "lo"))
    smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    up = links.select(F.col("lo").alias("node"), "hi")
    return up.join(smallest, "node").select("hi", F.col("least").alias("lo")).distinct()


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """``links`` (hi > lo): every node and its smaller neighbours are linked to the smallest of them."""
    smallest = links.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = links.join(smallest, "hi").where(F.col("lo") > F.col("least")).select(F.col("lo").alias("hi"), "least")
    return moved.union(smallest).select("hi", F.col("least").alias("lo")).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``links``; ``component`` is the smallest node it reaches.

    ``a`` and ``b`` hold long node ids.  Repeated links, links to itself and links in either direction
    are fine; a link with a NULL end is ignored.  No links give no rows.
    """
    pairs = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"), (F.col(a) == F.col(b)).alias("same"))
    links = pairs.where(~F.col("same")).select("hi", "lo").distinct().checkpoint()
    state = None
    while True:
        new = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
        if new == state:
            break
        state = new
        links = _smaller_to_smallest(_larger_to_smallest(links)).checkpoint()
    roots = links.select(F.col("lo").alias("node")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
