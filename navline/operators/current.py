"""Current versions of re-delivered records.

The administrator re-delivers rows: identical copies, corrections under the same
id with a later load time, restated valuations.  These operators reduce a
delivery log to its current state with one hash shuffle on the id.  The newest
version is picked with a ranked window filter rather than by packing whole rows
into an aggregate, so Catalyst still prunes unused columns down to the scan,
and Spark inserts a per-partition group limit before the shuffle, so at most
one row per id and map task crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    Rows that tie on ``order`` within a key must be copies of each other, so which
    copy survives does not matter.  Columns and their order are preserved.
    """
    keys = [key] if isinstance(key, str) else list(key)
    newest_first = Window.partitionBy(*keys).orderBy(F.col(order).desc_nulls_last())
    return (
        df.withColumn("_version_rank", F.row_number().over(newest_first))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def distinct_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Collapse rows that repeat a key; such rows are identical copies by contract."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def current_cashflows(cashflows: DataFrame) -> DataFrame:
    """Per CashflowID the delivery with the latest LoadedAt; identical repeats count once."""
    return latest_version(cashflows, "CashflowID", "LoadedAt")


def current_valuations(nav: DataFrame) -> DataFrame:
    """Per NAVID the delivery with the latest LoadedAt; a restatement replaces the original."""
    return latest_version(nav, "NAVID", "LoadedAt")


def distinct_funds(funds: DataFrame) -> DataFrame:
    return distinct_by_key(funds, "FundID")


def distinct_commitments(commitments: DataFrame) -> DataFrame:
    return distinct_by_key(commitments, "CommitmentID")


def distinct_allocations(investor_cashflows: DataFrame) -> DataFrame:
    return distinct_by_key(investor_cashflows, "InvestorCashflowID")


def distinct_asset_snapshots(asset_snapshots: DataFrame) -> DataFrame:
    return distinct_by_key(asset_snapshots, "AssetSnapshotID")
