"""Incremental refresh of the quarterly performance mart.

With the mart's rows the store keeps what it was built from: for each feed and
load day, the number of deliveries and a checksum over them.  A run compares
these with the raw tables.  Days that differ hold new deliveries, also when
those carry an old load time, and every fund that any version of their ids
belonged to is recomputed from all versions of its cashflows and valuations.  Other funds keep their stored
rows.  Rows and checksums are committed together as one version, so a run that
stops midway leaves the previous version current and a restart redoes the same
work.

Fund and calendar reference data carry no load time; a change to them needs a
full rebuild (``mart_fund_quarterly_performance``).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navline.plans import mart, star
from navline.sources.store import TableStore

NAMESPACE = "mart"
TABLE = "mart_fund_quarterly_performance_incremental"


def _loads(df: DataFrame, feed: str) -> DataFrame:
    """(feed, load_day, deliveries, checksum) per day of ``LoadedAt``; deliveries without one share a day."""
    return df.groupBy(F.lit(feed).alias("feed"), _load_day(df).alias("load_day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)")).alias("checksum"),
    )


def _load_day(df: DataFrame) -> Column:
    return F.coalesce(F.to_date(df["LoadedAt"]), F.lit("0001-01-01").cast("date"))


def _arrived(df: DataFrame, feed: str, changed: DataFrame, key: str) -> DataFrame:
    """Ids delivered on the changed load days of ``feed``."""
    days = changed.where(F.col("feed") == feed).select("load_day")
    return df.select(key, _load_day(df).alias("load_day")).join(days, "load_day", "left_semi").select(key).distinct()


def _history(df: DataFrame, key: str, funds: DataFrame) -> DataFrame:
    """All versions of every id that ever belonged to one of ``funds``.

    Versions of other funds stay in, so that a record that moved away, or lost
    its fund, is not mistaken for current.
    """
    ids = df.join(funds, "FundID", "left_semi").select(key).distinct()
    return df.join(ids, key, "left_semi")


def refresh_mart(
    spark: SparkSession,
    store: TableStore,
    raw,
    up_to: datetime | None = None,
    namespace: str = NAMESPACE,
    table: str = TABLE,
) -> DataFrame:
    """Bring the stored mart up to date with all deliveries that it does not reflect (loaded by ``up_to``)."""

    def visible(df: DataFrame) -> DataFrame:
        return df if up_to is None else df.where(F.col("LoadedAt") <= F.lit(up_to))

    nav, cashflows = visible(raw.nav), visible(raw.cashflows)
    loads = _loads(cashflows, "cashflows").union(_loads(nav, "nav"))
    version = store.current(namespace, table)
    if version is None:
        rows = mart.mart_fund_quarterly_performance(
            star.fact_nav(nav), star.fact_cashflows(cashflows), star.dim_fund(raw.funds), star.dim_date(raw.date_dim)
        )
        return store.read_part(store.publish_parts(namespace, table, {"rows": rows, "loads": loads}), "rows")

    stored = store.read_part(version, "rows")
    changed = loads.join(store.read_part(version, "loads"), loads.columns, "left_anti").select("feed", "load_day")
    if changed.isEmpty():
        return stored
    touched = (
        cashflows.join(_arrived(cashflows, "cashflows", changed, "CashflowID"), "CashflowID", "left_semi").select("FundID")
        .union(nav.join(_arrived(nav, "nav", changed, "NAVID"), "NAVID", "left_semi").select("FundID"))
        .where(F.col("FundID").isNotNull())
        .distinct()
    )
    named = touched.withColumnRenamed("FundID", "fund_id")
    recomputed = mart.mart_fund_quarterly_performance(
        star.fact_nav(_history(nav, "NAVID", touched)).join(named, "fund_id", "left_semi"),
        star.fact_cashflows(_history(cashflows, "CashflowID", touched)).join(named, "fund_id", "left_semi"),
        star.dim_fund(raw.funds), star.dim_date(raw.date_dim),
    )
    rows = stored.join(named, "fund_id", "left_anti").unionByName(recomputed).select(*mart.MART_COLUMNS)
    return store.read_part(store.publish_parts(namespace, table, {"rows": rows, "loads": loads}), "rows")
