"""Views beyond the mart: carried interest, performance as first published, liquidity forecasts, look-through.

Point-in-time sums reuse the cumulative as-of rollup; forecasts and look-through exposures aggregate to a few
rows per strategy or fund before they are joined with funds and investors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navline.functions.dates import date_from_key
from navline.functions.money import distribution_part, paid_in_part, safe_ratio, sum_or_zero
from navline.operators.asof import cumulative_asof
from navline.operators.current import (
    current_cashflows, current_valuations, distinct_by_key, distinct_commitments, distinct_funds,
)
from navline.operators.rangejoin import bounded_pairs

REPORTING_DATE_KEY = 20251231


def carried_interest_accrual(nav: DataFrame, cashflows: DataFrame, funds: DataFrame) -> DataFrame:
    """Carried interest due if a fund were sold at each valuation: preferred return first, then full catch-up.

    Every flow is discounted to one common day, so the balance that investors are owed at any valuation is a
    running sum times one factor.
    """
    terms = distinct_funds(funds).select(
        F.col("FundID").alias("fund_id"), (1 + F.col("PreferredReturnRate").cast("double")).alias("growth"),
        F.col("CarryRate").alias("carry_rate"),
    )
    snaps = current_valuations(nav).select(
        F.col("NAVID").alias("nav_id"), F.col("FundID").alias("fund_id"),
        F.col("ValuationDateKey").alias("valuation_date_key"), date_from_key("ValuationDateKey").alias("day"),
        F.col("NAV").alias("nav_amount"),
    ).where("day IS NOT NULL").join(terms, "fund_id")
    flows = current_cashflows(cashflows).select(
        F.col("FundID").alias("fund_id"), date_from_key("DateKey").alias("flow_day"), F.col("Amount").alias("amount")
    ).where("flow_day IS NOT NULL AND amount IS NOT NULL").join(terms.select("fund_id", "growth"), "fund_id")
    owed = F.expr("CASE WHEN growth > 0 THEN -CAST(amount AS double) * pow(growth, -unix_date(flow_day) / 365) END")
    summed = cumulative_asof(
        snaps, flows, "fund_id", "day", "flow_day", {"net_flow": F.col("amount"), "discounted": owed}, dtype=None
    )
    figures = summed.withColumn("profit", F.expr("CAST(nav_amount + net_flow AS decimal(38,2))")).withColumn(
        "hurdle_balance", F.expr("CASE WHEN growth > 0 THEN discounted * pow(growth, unix_date(day) / 365) END")
    )
    carried = F.greatest(
        F.lit(0.0), F.least(F.expr("CAST(nav_amount AS double) - hurdle_balance"), F.expr("CAST(carry_rate AS double) * CAST(profit AS double)"))
    )
    return figures.select(
        "nav_id", "fund_id", "valuation_date_key", "nav_amount", "profit", "hurdle_balance",
        F.when(F.col("hurdle_balance").isNotNull(), carried).alias("carried_interest"),
    )


def performance_as_published(nav: DataFrame, cashflows: DataFrame) -> DataFrame:
    """Each valuation's CHF figures as known when it was first delivered, beside today's."""
    version = F.struct("FundID", "ValuationDateKey", "NAVCHF")
    snaps = nav.groupBy(F.col("NAVID").alias("nav_id")).agg(
        F.min("LoadedAt").alias("published_at"), F.min_by(version, "LoadedAt").alias("first"),
        F.max_by(version, "LoadedAt").alias("last"),
    )
    deliveries = cashflows.select("CashflowID", "LoadedAt", "FundID", "DateKey", "AmountCHF").dropDuplicates(["CashflowID", "LoadedAt"])
    replaced = F.lead("LoadedAt").over(Window.partitionBy("CashflowID").orderBy("LoadedAt"))
    known = deliveries.select(
        F.col("FundID").alias("fund"), F.col("DateKey").alias("date_key"), F.col("AmountCHF").alias("amount_chf"),
        "CashflowID", F.col("LoadedAt").alias("known_from"), replaced.alias("known_until"),
    )
    published = (
        bounded_pairs(
            snaps.select("nav_id", "published_at", F.col("first.FundID").alias("fund"), F.col("first.ValuationDateKey").alias("key")),
            known, "fund", "key", "date_key", spread_by=["CashflowID"],
            counted=(nav.select(F.col("FundID").alias("fund")), cashflows.select(F.col("FundID").alias("fund"))),
        )
        .where("known_from <= published_at AND (known_until IS NULL OR known_until > published_at)")
        .groupBy("nav_id")
        .agg(sum_or_zero(paid_in_part("amount_chf")).alias("paid"), sum_or_zero(distribution_part("amount_chf")).alias("distributed"))
    )
    current = cumulative_asof(
        snaps.select(
            "nav_id", F.col("last.FundID").alias("fund_id"), F.col("last.ValuationDateKey").alias("valuation_date_key"), "published_at",
            F.col("first.NAVCHF").alias("published_nav_chf"), F.col("last.NAVCHF").alias("current_nav_chf"),
        ),
        known.where("known_until IS NULL").withColumnRenamed("fund", "fund_id"), "fund_id", "valuation_date_key", "date_key",
        {"current_paid_in_chf": paid_in_part("amount_chf"), "current_distributions_chf": distribution_part("amount_chf")},
    )
    both = current.join(published, "nav_id", "left").select(
        "*",
        F.expr("CAST(coalesce(paid, 0) AS decimal(38,2))").alias("published_paid_in_chf"),
        F.expr("CAST(coalesce(distributed, 0) AS decimal(38,2))").alias("published_distributions_chf"),
    )
    rated = both.select("*", *[
        safe_ratio(f"{k}_nav_chf + {k}_distributions_chf", f"{k}_paid_in_chf").alias(f"{k}_tvpi") for k in ("published", "current")
    ])
    figures = [f"{k}_{c}" for k in ("published", "current") for c in ("nav_chf", "paid_in_chf", "distributions_chf", "tvpi")]
    return rated.select(
        "nav_id", "fund_id", "valuation_date_key", "published_at", *figures,
        F.expr("CAST(current_tvpi - published_tvpi AS decimal(38,6))").alias("tvpi_change"),
    )


def liquidity_forecast(funds: DataFrame, cashflows: DataFrame, last_quarter: tuple[int, int] = (2025, 4), quarters: int = 12) -> DataFrame:
    """Expected calls and distributions of each fund in the quarters after ``last_quarter``.

    A fund is expected to call and distribute the share of its size that funds of its strategy did at the same
    age, in quarters since first close, as far as they had reached that age by ``last_quarter``.
    """
    last = last_quarter[0] * 4 + last_quarter[1] - 1
    quarter = "year({0}) * 4 + quarter({0}) - 1"
    dated = distinct_funds(funds).select(
        F.col("FundID").alias("fund_id"), F.col("Strategy").alias("strategy"), date_from_key("FirstCloseDateKey").alias("closed"),
        F.col("FundSizeCHFAtFinalClose").alias("size"),
    ).where("closed IS NOT NULL").withColumn("start", F.expr(quarter.format("closed"))).drop("closed")
    peers = (
        dated.groupBy("strategy", "start").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")).where(F.col("start") <= last)
        .select("strategy", "n", "size", F.explode(F.sequence(F.lit(0), last - F.col("start"))).alias("age"))
        .groupBy("strategy", "age").agg(F.sum("n").alias("peer_count"), F.sum("size").alias("peer_size"))
    )
    moved = (
        current_cashflows(cashflows)
        .select(F.col("FundID").alias("fund_id"), date_from_key("DateKey").alias("day"), F.col("AmountCHF").alias("amount"))
        .withColumn("quarter", F.expr(quarter.format("day"))).where(F.col("quarter") <= last)
        .groupBy("fund_id", "quarter")
        .agg(F.sum(paid_in_part("amount")).alias("calls"), F.sum(distribution_part("amount")).alias("distributions"))
        .join(dated, "fund_id").groupBy("strategy", (F.col("quarter") - F.col("start")).alias("age"))
        .agg(F.sum("calls").alias("calls"), F.sum("distributions").alias("distributions"))
    )
    ahead = dated.select("*", F.explode(F.sequence(F.lit(last + 1), F.lit(last + quarters))).alias("quarter")).withColumn(
        "age", F.col("quarter") - F.col("start")
    )
    share = "CASE WHEN peer_size <> 0 THEN CAST(size AS double) * CAST(coalesce({0}, 0) AS double) / CAST(peer_size AS double) END"
    return ahead.join(peers.join(moved, ["strategy", "age"], "left").withColumnRenamed("size", "_"), ["strategy", "age"], "left").select(
        "fund_id", F.expr("concat(quarter div 4, ' Q', quarter % 4 + 1)").alias("year_quarter"), F.col("age").cast("int").alias("age"),
        F.expr("coalesce(peer_count, 0L)").alias("peer_count"), F.expr(share.format("calls")).alias("expected_calls_chf"),
        F.expr(share.format("distributions")).alias("expected_distributions_chf"),
    )


def investor_look_through(
    commitments: DataFrame, assets: DataFrame, asset_snapshots: DataFrame, as_of: int = REPORTING_DATE_KEY
) -> DataFrame:
    """Each investor's CHF share of the assets held by their funds, by sector and region."""
    newest = asset_snapshots.where(F.col("ValuationDateKey") <= as_of).groupBy("AssetID").agg(
        F.max_by(F.struct("FundID", "FairValueCHF"), F.struct("ValuationDateKey", "AssetSnapshotID")).alias("s")
    )
    held = distinct_by_key(assets, "AssetID").where(F.col("ExitDateKey").isNull() | (F.col("ExitDateKey") > as_of))
    by_fund = (
        newest.where("s.FairValueCHF <> 0").join(held.select("AssetID", "Sector", "Region"), "AssetID")
        .groupBy(F.col("s.FundID").alias("FundID"), F.col("Sector").alias("sector"), F.col("Region").alias("region"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("s.FairValueCHF").cast("decimal(25,2)").alias("value"))
    )
    shares = distinct_commitments(commitments).where(F.col("CommitmentDateKey") <= as_of).groupBy("FundID", "InvestorID").agg(
        F.sum("CommitmentPctOfFund").cast("decimal(12,10)").alias("share")
    )
    exposure = by_fund.join(shares, "FundID").groupBy(F.col("InvestorID").alias("investor_id"), "sector", "region").agg(
        F.sum("n").alias("asset_count"), F.round(F.sum(F.col("value") * F.col("share")), 2).cast("decimal(38,2)").alias("exposure_chf")
    )
    whole = F.sum("exposure_chf").over(Window.partitionBy("investor_id"))
    return exposure.withColumn("whole", whole).withColumn("share_of_total", safe_ratio("exposure_chf", "whole")).drop("whole")
