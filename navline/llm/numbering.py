"""Gapless positions of rows in order, without sorting a large group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navline.llm.common import written


def number_in_order(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``df`` with ``pos``, from 0 within each ``group`` by ``order``, and ``n``, the rows of the group.

    ``group`` must not be NULL.  Rows are dealt by ranges of (group, order), numbered within each range, and moved on by
    the rows of their group in earlier ranges, so a group of any size is shared by many tasks.
    """
    ranged = written(df.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()))
    counts = ranged.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_held"))
    whole = Window.partitionBy(group)
    starts = counts.select(
        group, "_range", F.sum("_held").over(whole).alias("n"),
        (F.sum("_held").over(whole.orderBy("_range")) - F.col("_held")).alias("_start"),
    )
    within = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order)) - 1
    placed = ranged.withColumn("_within", within).join(starts, [group, "_range"])
    return placed.withColumn("pos", F.col("_start") + F.col("_within")).drop("_range", "_start", "_within")
