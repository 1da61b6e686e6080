"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_key(df: DataFrame, key: str, most: int) -> DataFrame:
    """Rows of the at most ``most`` keys with the smallest hashes; the same for any order or partitioning of ``df``."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    return df.join(F.broadcast(keys.orderBy(F.xxhash64(key), key).limit(most)), key, "left_semi")
