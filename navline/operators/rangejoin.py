"""Equi-join plus an inclusive ``<=`` bound, spread over tasks for hot keys.

Some outputs are, by definition, every (snapshot, earlier event) pair of a series,
or every (flow, eligible commitment) pair of a fund.  Spark plans these as a
sort-merge join on the series key with the bound as a join condition, so one
series holding a third of all events would be joined inside one task.

``bounded_pairs`` counts the rows of both sides per key (partial aggregates) and
keeps only the hot keys, those that could give more than ``pairs_per_task`` pairs.
Each is split into buckets: its many-side rows pick a bucket by a hash of their
identity, and its few-side rows are repeated once per bucket.  All other keys use
bucket 0.  The equi-join then runs on (key, bucket), so a task makes about
``pairs_per_task`` pairs of one key at most, and the result is exactly the unsalted join.

The hot-key table is broadcast.  Two sides whose product exceeds P have more than
2 * sqrt(P) rows together, so among N rows at most N / (2 * sqrt(P)) keys are hot:
one in 14,000 rows by default, whatever the data's distribution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_PAIRS_PER_TASK = 50_000_000

_BUCKETS = "_pair_buckets"
_BUCKET = "_pair_bucket"


def hot_keys(few: DataFrame, many: DataFrame, keys: Sequence[str], pairs_per_task: int) -> DataFrame:
    """Keys with more than ``pairs_per_task`` possible pairs, with the number of buckets each is split into."""
    many_n = many.groupBy(*keys).agg(F.count(F.lit(1)).alias("_many_n"))
    few_n = few.groupBy(*keys).agg(F.count(F.lit(1)).alias("_few_n"))
    buckets = F.least(F.ceil(F.col("_many_n") * F.col("_few_n") / F.lit(pairs_per_task)), F.col("_many_n"))
    return (
        many_n.join(few_n, keys)
        .where(F.col("_many_n") * F.col("_few_n") > F.lit(pairs_per_task))
        .select(*keys, buckets.cast("int").alias(_BUCKETS))
    )


def bounded_pairs(
    few: DataFrame,
    many: DataFrame,
    by: str | Sequence[str],
    few_bound: str,
    many_bound: str,
    spread_by: Sequence[str],
    pairs_per_task: int = DEFAULT_PAIRS_PER_TASK,
    many_first: bool = True,
    counted: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Inner join of ``few`` and ``many`` on ``by`` where ``many[many_bound] <= few[few_bound]``
    (or ``few[few_bound] <= many[many_bound]`` when ``many_first`` is false).

    Both sides keep all their columns; ``by`` appears once.  Column names other
    than ``by`` must not overlap.  ``spread_by`` names the ``many`` columns whose
    hash chooses a row's bucket.  Rows with a NULL key or bound never match.
    ``counted`` gives tables to count keys in, for ``few`` and ``many``, where the
    sides themselves take work to compute; they should have at least as many rows per key.
    """
    keys = [by] if isinstance(by, str) else list(by)
    hot = F.broadcast(hot_keys(*(counted or (few, many)), keys, pairs_per_task))
    many_b = (
        many.join(hot, keys, "left")
        .withColumn(
            _BUCKET,
            F.when(F.col(_BUCKETS).isNull(), F.lit(0))
            .otherwise(F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.col(_BUCKETS)))
            .cast("int"),
        )
        .drop(_BUCKETS)
        .alias("_many")
    )
    few_b = (
        few.join(hot, keys, "left")
        .withColumn(_BUCKET, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_BUCKETS), F.lit(1)) - 1)))
        .drop(_BUCKETS)
        .alias("_few")
    )
    cond = [F.col(f"_few.{k}") == F.col(f"_many.{k}") for k in keys] + [
        F.col(f"_few.{_BUCKET}") == F.col(f"_many.{_BUCKET}"),
        (F.col(f"_many.{many_bound}") <= F.col(f"_few.{few_bound}")) if many_first
        else (F.col(f"_few.{few_bound}") <= F.col(f"_many.{many_bound}")),
    ]
    joined = few_b.join(many_b, cond, "inner")
    few_cols = [F.col(f"_few.{c}") for c in few.columns]
    many_cols = [F.col(f"_many.{c}") for c in many.columns if c not in keys]
    return joined.select(*few_cols, *many_cols)
