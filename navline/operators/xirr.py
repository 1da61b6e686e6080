"""Annualised money-weighted return (XIRR) as a distributed Spark job.

For each series (a valuation snapshot, an investor's holding in a fund) the flows
are first netted per day by a partial aggregate, which bounds a series by its
number of distinct days, a calendar bound that does not grow with the number of
events.  The netted days are hash-partitioned by series into at least as many
partitions as the cluster has cores (solving is CPU-bound on few bytes, and
byte-based coalescing would otherwise put every series in one task) and sorted
by series and day within each partition, so each series arrives contiguous.

Root finding is the one step Spark's built-in expressions do slowly: higher-order
functions are interpreted element by element.  ``mapInPandas`` instead streams
the sorted rows in Arrow batches; complete series (a series cut by a batch
boundary is carried into the next batch) go to a vectorised NumPy bisection
that advances every series at once, 50 halvings of [-0.99, 10] (width about
1e-14), far inside the six reported decimals.

The rate r solves sum(amount / (1 + r) ** t) = 0 with t in years of 365 days
since the series' first day.  It is NULL when the netted amounts are not of both
signs, when all fall on one day, or when the present value has the same sign at
both ends of the range.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOWER_RATE = -0.99
UPPER_RATE = 10.0
ITERATIONS = 50

# The solver runs in Python workers; ship this module's functions by value so
# executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def solve_rates(t: np.ndarray, a: np.ndarray, lengths: np.ndarray,
                lower: float = LOWER_RATE, upper: float = UPPER_RATE, iterations: int = ITERATIONS) -> np.ndarray:
    """Bisection for many series at once; ``t`` and ``a`` are the series concatenated, NaN where unsolvable."""
    n = len(lengths)
    series = np.repeat(np.arange(n), lengths)

    def npv(rate: np.ndarray) -> np.ndarray:
        return np.bincount(series, weights=a * np.exp(-t * np.log1p(rate)[series]), minlength=n)

    lo, hi = np.full(n, lower), np.full(n, upper)
    f_lo, f_hi = npv(lo), npv(hi)
    positive = np.bincount(series, weights=(a > 0).astype(float), minlength=n) > 0
    negative = np.bincount(series, weights=(a < 0).astype(float), minlength=n) > 0
    solvable = positive & negative & (lengths > 1) & (np.sign(f_lo) * np.sign(f_hi) <= 0)
    for _ in range(iterations):
        mid = (lo + hi) / 2.0
        f_mid = npv(mid)
        same = np.sign(f_mid) == np.sign(f_lo)
        lo = np.where(same, mid, lo)
        f_lo = np.where(same, f_mid, f_lo)
        hi = np.where(same, hi, mid)
    return np.where(solvable, np.round((lo + hi) / 2.0, 6), np.nan)


def _solve_frame(frame: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    """Rates for complete series in ``frame``, whose rows are sorted by series then day."""
    change = (frame[keys].shift() != frame[keys]).any(axis=1).to_numpy()
    change[0] = True
    starts = np.flatnonzero(change)
    lengths = np.diff(np.append(starts, len(frame)))
    day = frame["_day"].to_numpy(dtype=float)
    first = np.repeat(day[starts], lengths)
    rates = solve_rates((day - first) / 365.0, frame["_a"].to_numpy(dtype=float), lengths)
    out = frame.iloc[starts][keys].reset_index(drop=True)
    out["xirr"] = pd.Series(rates).astype(object).where(~np.isnan(rates), None)
    return out


def _solver(keys: list[str]):
    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for batch in batches:
            frame = batch if carry is None else pd.concat([carry, batch], ignore_index=True)
            if frame.empty:
                continue
            last = (frame[keys] == frame[keys].iloc[-1]).all(axis=1).to_numpy()
            cut = len(frame) - int(np.argmin(last[::-1])) if not last.all() else 0
            carry = frame.iloc[cut:].reset_index(drop=True)
            if cut:
                yield _solve_frame(frame.iloc[:cut].reset_index(drop=True), keys)
        if carry is not None and not carry.empty:
            yield _solve_frame(carry, keys)

    return solve


def xirr(flows: DataFrame, group: Sequence[str], date: str, amount: str) -> DataFrame:
    """One row per ``group`` value with column ``xirr`` (double).

    ``flows`` holds dated amounts; rows with a NULL date or amount are ignored.
    Same-day amounts are netted before solving.
    """
    keys = list(group)
    session = flows.sparkSession
    parallelism = max(session.sparkContext.defaultParallelism, int(session.conf.get("spark.sql.shuffle.partitions")))
    netted = (
        flows.where(F.col(date).isNotNull() & F.col(amount).isNotNull())
        .groupBy(*keys, F.col(date).alias("_d"))
        .agg(F.sum(F.col(amount)).cast("double").alias("_a"))
        .select(*keys, F.datediff(F.col("_d"), F.lit("1970-01-01").cast("date")).alias("_day"), "_a")
        .repartition(parallelism, *keys)
        .sortWithinPartitions(*keys, "_day")
    )
    schema = T.StructType([netted.schema[k] for k in keys] + [T.StructField("xirr", T.DoubleType())])
    return netted.mapInPandas(_solver(keys), schema)
