"""Nearest-row as-of join: each row gets the newest row of another table dated on or before its own day.

A join on the key with the date as a condition would pair every row with all earlier ones.  Here both sides are first
reduced to one row per key and day, by aggregates that combine before the shuffle, so a key of any number of rows
is bounded by its days.  One running window per key then carries the newest row forward, and the days found are joined
back to the rows that asked for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nearest_earlier(
    rows: DataFrame, others: DataFrame, by: Sequence[str], at: str, other_at: str, value: Column, newest: Column, name: str
) -> DataFrame:
    """``rows`` with ``name``: ``value`` of the row of ``others`` with the same ``by`` and the greatest ``other_at`` up to ``at``.

    Among rows of one day the greatest ``newest`` wins.  ``name`` is NULL where there is no such row, and where a
    key or ``at`` is NULL; rows of ``others`` with a NULL key or day are never found.
    """
    keys = list(by)
    daily = others.dropna(subset=[*keys, other_at])
    daily = daily.groupBy(*keys, F.col(other_at).alias("_day")).agg(F.max_by(value, newest).alias(name))
    asked = rows.select(*keys, F.col(at).alias("_day")).distinct().withColumn("_asks", F.lit(True))
    forward = Window.partitionBy(*keys).orderBy("_day", F.col("_asks").asc_nulls_first())
    found = (
        daily.unionByName(asked, allowMissingColumns=True)
        .withColumn(name, F.last(name, ignorenulls=True).over(forward.rowsBetween(Window.unboundedPreceding, 0)))
        .where("_asks").drop("_asks").withColumnRenamed("_day", at)
    )
    return rows.join(found, [*keys, at], "left").select(*rows.columns, name)
