"""Rank within groups without sorting any group in one task.

A window ``rank() OVER (PARTITION BY keys ORDER BY value DESC)`` sends every
row of a group to one task, so a group holding a third of all rows is sorted
by a single core.  ``sliced_rank`` cuts a large group's values into slices at
approximate quantiles, so a slice holds about as many rows as the next one
whatever the values are, outliers included.  The quantiles are stored before they
are used: a row's slice then depends on the row alone, however often Spark
computes it, and equal values share a slice.  Each slice ranks its own rows, and
a table of row counts per slice supplies how many rows lie in earlier slices.
The result equals the window rank exactly, with NULL values after all others.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navline.sources.store import stored_once

#: Groups of up to this many rows are ranked in one slice.
ROWS_PER_SLICE = 100_000
#: Slices of every larger group.
SLICES = 200


def _renamed(table: DataFrame, keys: list[str], prefix: str) -> tuple[DataFrame, F.Column]:
    """``table`` with its keys renamed, and the null-safe condition that they equal ``keys``."""
    out = table.withColumnsRenamed({k: f"{prefix}{i}" for i, k in enumerate(keys)})
    return out, reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"{prefix}{i}")) for i, k in enumerate(keys)])


def in_slices(df: DataFrame, keys: Sequence[str], value: str, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """``df`` with ``_rank_slice``, greater values in earlier slices of their group, and the group's ``_rank_rows`` and ``_rank_sum``."""
    cuts = F.percentile_approx(value, [k / SLICES for k in range(1, SLICES)], 10 * SLICES)
    counted = stored_once(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rank_rows"), F.sum(value).alias("_rank_sum"), cuts.alias("_rank_cuts")))
    groups, same_group = _renamed(counted, list(keys), "_rank_group_")
    above = F.size(F.filter("_rank_cuts", lambda cut: cut > F.col(value)))
    place = F.when(F.col(value).isNull(), SLICES).when(F.col("_rank_rows") > rows_per_slice, above).otherwise(0)
    return df.join(groups, same_group).withColumn("_rank_slice", place)


def sliced_rank(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    rank_col: str,
    count_col: str | None = None,
    sum_col: str | None = None,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """``df`` with ``rank_col`` = 1 + the number of rows in the same group (keys compared
    null-safely) with a larger ``value``; optionally the group's row count and sum of ``value``."""
    keys = list(keys)

    sliced = in_slices(df, keys, value, rows_per_slice)
    earlier = Window.partitionBy(*keys).orderBy("_rank_slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = sliced.groupBy(*keys, "_rank_slice").agg(F.count(F.lit(1)).alias("_n"))
    offsets, same_keys = _renamed(
        counts.select(*keys, F.col("_rank_slice").alias("_rank_of"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rank_before")),
        keys, "_rank_key_",
    )
    local = F.rank().over(Window.partitionBy(*keys, "_rank_slice").orderBy(F.col(value).desc_nulls_last()))
    ranked = sliced.withColumn("_rank_local", local).join(offsets, same_keys & (F.col("_rank_slice") == F.col("_rank_of")))
    extra = [F.col(c).alias(name) for c, name in (("_rank_rows", count_col), ("_rank_sum", sum_col)) if name]
    return ranked.select(*df.columns, *extra, (F.col("_rank_before") + F.col("_rank_local")).alias(rank_col))
