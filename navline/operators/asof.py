"""Cumulative as-of rollup: for each snapshot, the sums of all earlier flows.

The direct form joins every snapshot to every earlier flow of its series and
groups the pairs, so work grows with snapshots x flows and one large series
lands in one task.  Here flows are first netted per (series, day) with a
map-side-combined aggregate, which bounds a series by its number of active days
(a calendar bound, independent of event counts).  The netted days and the
snapshots are then unioned and a running sum over the series, ordered by
(ordering key, tag), gives every snapshot its totals in one pass.  Flow rows
carry tag 0 and snapshot rows tag 1, so a flow dated on a snapshot's day counts
for it (the bound is inclusive).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TAG = "_asof_tag"


def cumulative_asof(
    snapshots: DataFrame,
    flows: DataFrame,
    by: str | Sequence[str],
    snapshot_order: str,
    flow_order: str,
    measures: Mapping[str, Column],
    dtype: str | None = "decimal(38,2)",
) -> DataFrame:
    """Add one cumulative column per measure to ``snapshots``.

    ``measures`` maps an output name to a column expression over ``flows``; each
    output is the sum of that expression over the flows of the same ``by`` value
    whose ``flow_order`` is at most the snapshot's ``snapshot_order`` (NULLs add
    nothing; no flow gives 0).  Flows with a NULL series key or ordering value
    never match, and neither do snapshots with a NULL ordering value.  The
    output keeps every snapshot row and column; sums are cast to ``dtype``
    (decimal(38,2) by default; ``None`` keeps Spark's sum type).
    """
    keys = [by] if isinstance(by, str) else list(by)
    key_ok = F.lit(True)
    for k in keys:
        key_ok = key_ok & F.col(k).isNotNull()
    daily = (
        flows.where(key_ok & F.col(flow_order).isNotNull())
        .groupBy(*keys, F.col(flow_order).alias(snapshot_order))
        .agg(*[F.sum(expr).alias(name) for name, expr in measures.items()])
        .withColumn(_TAG, F.lit(0))
    )
    snaps = snapshots.withColumn(_TAG, F.lit(1))
    stacked = snaps.unionByName(daily, allowMissingColumns=True)
    window = (
        Window.partitionBy(*keys)
        .orderBy(F.col(snapshot_order).asc_nulls_first(), F.col(_TAG))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = [
        F.when(F.col(snapshot_order).isNotNull(), F.sum(F.col(name)).over(window)).alias(name)
        for name in measures
    ]
    rolled = stacked.select(*snapshots.columns, _TAG, *running).where(F.col(_TAG) == 1)
    return rolled.select(
        *snapshots.columns,
        *[_cast(F.coalesce(F.col(name), F.lit(0)), dtype).alias(name) for name in measures],
    )


def _cast(c: Column, dtype: str | None) -> Column:
    return c if dtype is None else c.cast(dtype)
