"""Quarter-end close: the performance of funds whose deliveries are complete, and what the other funds lack.

Every quarter is a stored table of its own, with the published figures in one part and the funds held back in another.
Both parts are committed together, so readers never see a fund in neither or in both.  Closing a quarter again replaces
its table as a whole and leaves all other quarters alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navline.functions.money import ratio_sql, sum_or_zero
from navline.operators.current import distinct_by_key, distinct_funds
from navline.sources.store import TableStore

NAMESPACE = "quarter_close"
PUBLISHED = ["fund_id", "nav_id", "nav_chf", "paid_in_chf", "distributions_chf", "tvpi"]
HELD = ["fund_id", "nav_id", "missing_asset_values", "incomplete_cashflows", "reasons"]

_REASONS = """filter(array(
    CASE WHEN nav_id IS NULL THEN 'no valuation' END,
    CASE WHEN missing_asset_values > 0 THEN 'assets without a value' END,
    CASE WHEN incomplete_cashflows > 0 THEN 'incomplete cashflows' END), r -> r IS NOT NULL)"""


def missing_asset_values(assets: DataFrame, asset_snapshots: DataFrame, as_of: int) -> DataFrame:
    """(fund_id, missing_asset_values): assets held on the day ``as_of`` that have no snapshot of that day."""
    held = assets.where(F.col("EntryDateKey") <= as_of).where(F.col("ExitDateKey").isNull() | (F.col("ExitDateKey") > as_of))
    valued = asset_snapshots.where(F.col("ValuationDateKey") == as_of).select("AssetID")
    missing = distinct_by_key(held.select("AssetID", "FundID"), "AssetID").join(valued, "AssetID", "left_anti")
    return missing.groupBy(F.col("FundID").alias("fund_id")).agg(F.count(F.lit(1)).alias("missing_asset_values"))


def fund_readiness(
    as_of: int, funds: DataFrame, fact_nav: DataFrame, fact_cashflows: DataFrame, assets: DataFrame, asset_snapshots: DataFrame
) -> DataFrame:
    """Every fund with its valuation of the day ``as_of``, its sums up to then and the counts of what is missing."""
    values = fact_nav.where(F.col("date_id") == as_of).groupBy("fund_id").agg(
        F.max("nav_id").alias("nav_id"), F.max_by("nav_amount_chf", "nav_id").alias("nav_chf")
    )
    due = F.col("date_id") <= as_of
    flows = fact_cashflows.groupBy("fund_id").agg(
        F.count_if(F.col("signed_amount_chf").isNull() | F.col("cashflow_date").isNull()).alias("incomplete_cashflows"),
        sum_or_zero(F.when(due, F.col("paid_in_amount_chf"))).alias("paid_in_chf"),
        sum_or_zero(F.when(due, F.col("distribution_amount_chf"))).alias("distributions_chf"),
    )
    counts = {"missing_asset_values": "BIGINT", "incomplete_cashflows": "BIGINT"}
    sums = {"paid_in_chf": "DECIMAL(38,2)", "distributions_chf": "DECIMAL(38,2)"}
    return (
        distinct_funds(funds).select(F.col("FundID").alias("fund_id"))
        .join(values, "fund_id", "left").join(flows, "fund_id", "left")
        .join(missing_asset_values(assets, asset_snapshots, as_of), "fund_id", "left")
        .selectExpr("fund_id", "nav_id", "nav_chf", *[f"CAST(coalesce({c}, 0) AS {t}) AS {c}" for c, t in (counts | sums).items()])
    )


def close_quarter(
    store: TableStore, as_of: int, funds: DataFrame, fact_nav: DataFrame, fact_cashflows: DataFrame,
    assets: DataFrame, asset_snapshots: DataFrame,
) -> DataFrame:
    """Store the close of the quarter that ends on the date key ``as_of``; returns one row per fund.

    A fund is published if it has a valuation of that day, every asset that it holds has one too, and all its cashflows
    have an amount in CHF and a real date.  ``fact_nav`` and ``fact_cashflows`` are the star tables, stored or not.
    """
    ready = fund_readiness(as_of, funds, fact_nav, fact_cashflows, assets, asset_snapshots).withColumn("reasons", F.expr(_REASONS))
    figures = ready.where("size(reasons) = 0").withColumn("tvpi", F.expr(ratio_sql("nav_chf + distributions_chf", "paid_in_chf")))
    parts = {"published": figures.select(*PUBLISHED), "held": ready.where("size(reasons) > 0").select(*HELD)}
    store.publish_parts(NAMESPACE, f"q{as_of}", parts)
    none = F.lit(0).cast("long")
    published = published_funds(store, as_of).withColumns(
        {"missing_asset_values": none, "incomplete_cashflows": none, "published": F.lit(True)}
    )
    held = held_funds(store, as_of).drop("reasons").withColumn("published", F.lit(False))
    return published.unionByName(held, allowMissingColumns=True).select(
        "fund_id", "nav_id", "missing_asset_values", "incomplete_cashflows", "published", *PUBLISHED[2:]
    )


def published_funds(store: TableStore, as_of: int) -> DataFrame | None:
    """The published figures of a quarter; None before its first close."""
    return store.read(NAMESPACE, f"q{as_of}", "published")


def held_funds(store: TableStore, as_of: int) -> DataFrame | None:
    """The funds that a quarter's close held back, with their reasons; None before its first close."""
    return store.read(NAMESPACE, f"q{as_of}", "held")
