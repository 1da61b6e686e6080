"""Overlap join: pairs of intervals with the same key that have at least one day in common.

Joined on the key alone, every interval of a key would meet all others.  Here each interval is listed in every bucket of
days that it touches, and the join runs on (key, bucket), so only intervals near each other in time meet and a key's
rows spread over many tasks.  Two intervals may share several buckets; the pair counts in the one where their overlap
begins, so it is found once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overlapping(
    left: DataFrame, right: DataFrame, by: Sequence[str], left_days: tuple[str, str], right_days: tuple[str, str],
    bucket_days: int = 366,
) -> DataFrame:
    """Pairs of rows with equal ``by`` whose intervals overlap, with ``from_date`` and ``to_date`` of the overlap.

    ``left_days`` and ``right_days`` name the first and last day of each side's interval, both included.  Rows with a
    NULL key or day, or whose last day lies before their first, have no partner.  Apart from ``by``, the sides must
    not share column names.  Intervals should be a few buckets long: each row is repeated once per bucket.
    """

    def listed(df: DataFrame, first: str, last: str) -> DataFrame:
        bucket = lambda day: F.floor(F.unix_date(day) / bucket_days)
        spans = df.dropna(subset=[*by, first, last]).where(F.col(first) <= F.col(last))
        return spans.withColumn("_bucket", F.explode(F.sequence(bucket(first), bucket(last))))

    pairs = listed(left, *left_days).join(listed(right, *right_days), [*by, "_bucket"])
    pairs = pairs.withColumn("from_date", F.greatest(left_days[0], right_days[0])).withColumn("to_date", F.least(left_days[1], right_days[1]))
    first_shared = F.floor(F.unix_date("from_date") / bucket_days) == F.col("_bucket")
    return pairs.where((F.col("from_date") <= F.col("to_date")) & first_shared).drop("_bucket")
