"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Java regular expression of the separators between words: space, tab, line feed, vertical tab, form feed, return.
SPACES = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text`` as an array: maximal runs without separators; empty for NULL."""
    parts = F.split(F.coalesce(text, F.lit("")), SPACES)
    return F.filter(parts, lambda w: w != "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def carry(df: DataFrame, row: str, without: Iterable[str] = ()) -> Column:
    """All columns of ``df`` packed in one struct, so that working columns cannot clash with them.

    Columns whose names a result is about to use (``without``, any case) are left out.
    """
    taken = {c.lower() for c in without}
    kept = [F.col(f"`{c.replace('`', '``')}`") for c in df.columns if c.lower() not in taken]
    return F.struct(*kept, F.lit(True).alias("_carried")).alias(row)


def uncarry(df: DataFrame, row: str, *results: Column) -> DataFrame:
    """Columns packed by ``carry``, followed by ``results``."""
    names = [f.name for f in df.schema[row].dataType.fields if f.name != "_carried"]
    return df.select(*[F.col(row)[n].alias(n) for n in names], *results)


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt evenly over the shuffle partitions.

    A join of aggregated rows would keep their partitioning by key, and Spark cannot split a hot key between
    tasks then.  Dealt anew, both sides are shuffled for the join itself, and it can.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def written(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the session's checkpoint folder and read again.

    Like a checkpoint it is computed once and outlives executors; packed columns take far less disk.
    """
    spark = df.sparkSession
    place = f"{spark.conf.get('spark.checkpoint.dir').rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(place)
    return spark.read.schema(df.schema).parquet(place)
