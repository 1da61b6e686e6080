"""Investor-side jobs: pro-rata allocation, commitment analysis, capital accounts
and investor returns.

Commitments are few per fund (one per LP and closing), so windows partitioned
by fund stay small.  Investor allocations are many; their point-in-time sums are
netted per (investor, fund, day) before any window, and the flow x commitment
pairs of the allocation job are split over tasks for hot funds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navline.functions.dates import date_from_key
from navline.functions.money import distribution_part, money_times_share, paid_in_part, safe_ratio, sum_or_zero
from navline.operators.allocation import pro_rata_allocate
from navline.operators.asof import cumulative_asof
from navline.operators.current import (
    current_cashflows,
    current_valuations,
    distinct_allocations,
    distinct_by_key,
    distinct_commitments,
    distinct_funds,
)
from navline.operators.rangejoin import DEFAULT_PAIRS_PER_TASK, bounded_pairs
from navline.operators.rank import sliced_rank
from navline.operators.xirr import xirr

REPORTING_DATE_KEY = 20251231


def allocate_to_investors(
    cashflows: DataFrame, commitments: DataFrame, pairs_per_task: int = DEFAULT_PAIRS_PER_TASK
) -> DataFrame:
    """Split each current fund cashflow over the commitments in force on its date, to the cent."""
    flows = (
        current_cashflows(cashflows)
        .select(
            F.col("CashflowID").alias("cashflow_id"),
            F.col("FundID").alias("fund_id"),
            F.col("DateKey").alias("flow_key"),
            date_from_key("DateKey").alias("cashflow_date"),
            F.col("Amount").alias("amount"),
        )
        .where(F.col("fund_id").isNotNull() & F.col("amount").isNotNull() & F.col("cashflow_date").isNotNull())
    )
    comms = distinct_commitments(commitments).select(
        F.col("CommitmentID").alias("commitment_id"),
        F.col("FundID").alias("fund_id"),
        F.col("InvestorID").alias("investor_id"),
        F.col("CommitmentDateKey").alias("commitment_key"),
        F.col("CommitmentAmount").alias("commitment_amount"),
    )
    pairs = bounded_pairs(
        comms, flows, "fund_id", "commitment_key", "flow_key", spread_by=["cashflow_id"],
        pairs_per_task=pairs_per_task, many_first=False,
        counted=(commitments.select(F.col("FundID").alias("fund_id")), cashflows.select(F.col("FundID").alias("fund_id"))),
    )
    allocated = pro_rata_allocate(pairs, ["cashflow_id"], "amount", "commitment_amount", "commitment_id")
    return allocated.select(
        "cashflow_id", "commitment_id", "fund_id", "investor_id", "cashflow_date", "share", "allocated_amount"
    )


def commitment_investor_ranks(commitments: DataFrame, investors: DataFrame) -> DataFrame:
    comms = distinct_commitments(commitments)
    # Ranked in slices of the amounts, so a fund with very many commitments is
    # not sorted in one task.
    names = distinct_by_key(investors, "InvestorID").select(
        F.col("InvestorID"), F.col("InvestorName").alias("investor_name")
    )
    ranked = sliced_rank(comms, ["FundID"], "CommitmentAmount", "investor_rank", sum_col="_fund_total").select(
        "CommitmentID", "FundID", "InvestorID", "CommitmentAmount", "CommitmentAmountCHF",
        safe_ratio("CommitmentAmount", "_fund_total").alias("share_of_fund"),
        "investor_rank",
    )
    return ranked.join(names, "InvestorID", "left").select(
        F.col("CommitmentID").alias("commitment_id"),
        F.col("FundID").alias("fund_id"),
        F.col("InvestorID").alias("investor_id"),
        "investor_name",
        F.col("CommitmentAmount").alias("commitment_amount"),
        F.col("CommitmentAmountCHF").alias("commitment_amount_chf"),
        "share_of_fund",
        F.col("investor_rank").cast("int"),
    )


def fund_investor_concentration(commitments: DataFrame) -> DataFrame:
    """Investor count, top-1 and top-3 shares and the Herfindahl index of commitments per fund."""
    per_investor = (
        distinct_commitments(commitments)
        .groupBy("FundID", "InvestorID")
        .agg(F.sum("CommitmentAmount").alias("inv_total"))
    )
    # The top three per fund go through a filtered row_number, which Spark
    # limits per map task before the shuffle, so a fund with very many
    # investors never sends all of its rows to one window task.  The other
    # figures are plain aggregates that combine map-side.
    largest = Window.partitionBy("FundID").orderBy(F.col("inv_total").desc())
    top3 = (
        per_investor.withColumn("_pos", F.row_number().over(largest))
        .where(F.col("_pos") <= 3)
        .groupBy("FundID")
        .agg(F.sum("inv_total").alias("_top3"))
    )
    totals = per_investor.groupBy("FundID").agg(
        F.count("InvestorID").alias("investor_count"),
        sum_or_zero("inv_total").alias("total_committed"),
        F.max("inv_total").alias("_top1"),
        F.sum(F.col("inv_total") * F.col("inv_total")).alias("_squares"),
    )
    agg = totals.join(top3, "FundID", "left").withColumnRenamed("FundID", "fund_id")
    total = "total_committed"
    return agg.select(
        "fund_id", "investor_count", "total_committed",
        safe_ratio("_top1", total).alias("top1_share"),
        safe_ratio("_top3", total).alias("top3_share"),
        safe_ratio("_squares", "total_committed * total_committed").alias("hhi"),
    )


def fundraising_progress(commitments: DataFrame, funds: DataFrame) -> DataFrame:
    """Amount raised per fund and closing round, and the cumulative share of fund size reached."""
    rounds = (
        distinct_commitments(commitments)
        .groupBy("FundID", "ClosingRound")
        .agg(F.min("CommitmentDateKey").alias("_first_key"), F.sum("CommitmentAmount").alias("raised"))
        .withColumn("round_date", date_from_key("_first_key"))
    )
    so_far = (
        Window.partitionBy("FundID")
        .orderBy(F.col("round_date").asc_nulls_first())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative = F.when(
        F.col("round_date").isNotNull(), F.sum(F.when(F.col("round_date").isNotNull(), F.col("raised"))).over(so_far)
    )
    sizes = distinct_funds(funds).select("FundID", "FundSize")
    return (
        rounds.withColumn("cumulative_raised", cumulative.cast("decimal(38,2)"))
        .join(sizes, "FundID", "left")
        .select(
            F.col("FundID").alias("fund_id"),
            F.col("ClosingRound").alias("closing_round"),
            "round_date",
            F.col("raised").cast("decimal(38,2)").alias("raised"),
            "cumulative_raised",
            safe_ratio("cumulative_raised", "FundSize").alias("cumulative_pct_of_fund_size"),
        )
    )


def _commitment_flows(commitments: DataFrame) -> DataFrame:
    return distinct_commitments(commitments).select(
        "InvestorID", "FundID", F.col("CommitmentDateKey").alias("key"),
        F.col("CommitmentAmount").alias("committed"), F.col("CommitmentPctOfFund").alias("pct"),
        F.lit(None).cast("decimal(19,2)").alias("contributions"),
        F.lit(None).cast("decimal(19,2)").alias("distributions"),
        F.lit(None).cast("decimal(19,2)").alias("fees"),
    )


def _allocation_flows(investor_cashflows: DataFrame, amount: str) -> DataFrame:
    return distinct_allocations(investor_cashflows).select(
        "InvestorID", "FundID", F.col("DateKey").alias("key"),
        F.lit(None).cast("decimal(19,2)").alias("committed"),
        F.lit(None).cast("decimal(18,10)").alias("pct"),
        paid_in_part(amount).alias("contributions"),
        distribution_part(amount).alias("distributions"),
        F.expr(f"CASE WHEN Type IN ('FEE', 'EXPENSE') AND {amount} < 0 THEN -{amount} END").alias("fees"),
    )


CAPITAL_MEASURES = ("committed", "pct", "contributions", "distributions", "fees")


def capital_rollup(investor_cashflows: DataFrame, commitments: DataFrame, nav: DataFrame) -> DataFrame:
    """Per LP, fund and current valuation: cumulative commitments, commitment share, contributions,
    distributions and fees dated on or before the valuation key (native currency).

    One cumulative as-of rollup keyed by (investor, fund): commitments and
    allocations are netted per key day before the running window, so a pair's
    partition is bounded by its active days.
    """
    holders = distinct_commitments(commitments).select("InvestorID", "FundID").distinct()
    valuations = current_valuations(nav).select(
        "FundID", F.col("NAVID").alias("nav_id"), F.col("ValuationDateKey").alias("valuation_date_key"), "NAV"
    )
    snaps = holders.join(valuations, "FundID", "inner")
    flows = _commitment_flows(commitments).unionByName(_allocation_flows(investor_cashflows, "Amount"))
    return cumulative_asof(
        snaps, flows, ["InvestorID", "FundID"], "valuation_date_key", "key",
        {name: F.col(name) for name in CAPITAL_MEASURES},
        dtype=None,
    )


def investor_capital_accounts(investor_cashflows: DataFrame, commitments: DataFrame, nav: DataFrame) -> DataFrame:
    """Commitment, contributions, distributions, unfunded and NAV share per LP, fund and valuation (native)."""
    rolled = capital_rollup(investor_cashflows, commitments, nav)
    return rolled.select(
        F.col("InvestorID").alias("investor_id"),
        F.col("FundID").alias("fund_id"),
        "nav_id",
        "valuation_date_key",
        F.col("committed").cast("decimal(38,2)").alias("committed"),
        F.col("contributions").cast("decimal(38,2)").alias("contributions"),
        F.col("distributions").cast("decimal(38,2)").alias("distributions"),
        (F.col("committed") - F.col("contributions")).cast("decimal(38,2)").alias("unfunded"),
        money_times_share("NAV", "pct").alias("nav_share"),
    )


def investor_performance(
    investor_cashflows: DataFrame, commitments: DataFrame, nav: DataFrame, as_of: int = REPORTING_DATE_KEY
) -> DataFrame:
    """Whole-portfolio CHF paid-in, distributions, NAV share, DPI and TVPI per investor at ``as_of``."""
    comms = distinct_commitments(commitments).where(F.col("CommitmentDateKey") <= F.lit(as_of))
    investors = distinct_commitments(commitments).select("InvestorID").distinct()
    flows = (
        distinct_allocations(investor_cashflows)
        .where(F.col("DateKey") <= F.lit(as_of))
        .groupBy("InvestorID")
        .agg(
            sum_or_zero(paid_in_part("AmountCHF")).alias("paid_in_chf"),
            sum_or_zero(distribution_part("AmountCHF")).alias("distributions_chf"),
        )
    )
    holdings = comms.groupBy("InvestorID", "FundID").agg(F.sum("CommitmentPctOfFund").alias("pct"))
    marks = current_valuations(nav).where(F.col("ValuationDateKey") == F.lit(as_of)).select("FundID", "NAVCHF")
    nav_share = (
        holdings.join(marks, "FundID", "inner")
        .groupBy("InvestorID")
        .agg(sum_or_zero(money_times_share("NAVCHF", "pct")).alias("nav_share_chf"))
    )
    fund_count = comms.groupBy("InvestorID").agg(F.countDistinct("FundID").alias("fund_count"))
    joined = (
        investors.join(fund_count, "InvestorID", "left")
        .join(flows, "InvestorID", "left")
        .join(nav_share, "InvestorID", "left")
    )
    paid = F.coalesce(F.col("paid_in_chf"), F.lit(0)).cast("decimal(38,2)")
    dist = F.coalesce(F.col("distributions_chf"), F.lit(0)).cast("decimal(38,2)")
    share = F.coalesce(F.col("nav_share_chf"), F.lit(0)).cast("decimal(38,2)")
    return joined.select(
        F.col("InvestorID").alias("investor_id"),
        F.coalesce(F.col("fund_count"), F.lit(0)).cast("bigint").alias("fund_count"),
        paid.alias("paid_in_chf"),
        dist.alias("distributions_chf"),
        share.alias("nav_share_chf"),
    ).select(
        "*",
        safe_ratio("distributions_chf", "paid_in_chf").alias("dpi"),
        safe_ratio("distributions_chf + nav_share_chf", "paid_in_chf").alias("tvpi"),
    )


def investor_xirr(investor_cashflows: DataFrame, commitments: DataFrame, nav: DataFrame) -> DataFrame:
    """XIRR per investor and fund from allocated CHF flows plus the investor's share of the latest NAV."""
    allocations = distinct_allocations(investor_cashflows)
    pairs = allocations.select("InvestorID", "FundID").distinct()
    flows = allocations.select("InvestorID", "FundID", date_from_key("DateKey").alias("day"), F.col("AmountCHF").alias("amount"))
    latest = (
        current_valuations(nav)
        .groupBy("FundID")
        .agg(F.max_by(F.struct(date_from_key("ValuationDateKey").alias("day"), F.col("NAVCHF")),
                      F.struct("ValuationDateKey", "NAVID")).alias("_latest"))
        .select("FundID", "_latest.day", "_latest.NAVCHF")
    )
    shares = distinct_commitments(commitments).groupBy("InvestorID", "FundID").agg(
        F.sum("CommitmentPctOfFund").alias("pct")
    )
    terminal = (
        pairs.join(shares, ["InvestorID", "FundID"], "inner")
        .join(latest, "FundID", "inner")
        .select("InvestorID", "FundID", "day", (F.col("NAVCHF") * F.col("pct")).alias("amount"))
    )
    rates = xirr(flows.unionByName(terminal), ["InvestorID", "FundID"], "day", "amount")
    return pairs.join(rates, ["InvestorID", "FundID"], "left").select(
        F.col("InvestorID").alias("investor_id"), F.col("FundID").alias("fund_id"), "xirr"
    )


def investor_allocation_reconciliation(cashflows: DataFrame, investor_cashflows: DataFrame) -> DataFrame:
    """Each current fund cashflow beside the sum of its investor allocations, and the gap."""
    allocated = distinct_allocations(investor_cashflows).groupBy("CashflowID").agg(
        F.count(F.lit(1)).alias("allocation_count"), F.sum("Amount").alias("allocated")
    )
    flows = current_cashflows(cashflows).where(F.col("FundID").isNotNull()).select("CashflowID", "FundID", "Amount")
    joined = flows.join(allocated, "CashflowID", "left")
    alloc = F.coalesce(F.col("allocated"), F.lit(0)).cast("decimal(38,2)")
    return joined.select(
        F.col("CashflowID").alias("cashflow_id"),
        F.col("FundID").alias("fund_id"),
        F.col("Amount").alias("amount"),
        F.coalesce(F.col("allocation_count"), F.lit(0)).cast("bigint").alias("allocation_count"),
        alloc.alias("allocated"),
        (F.col("Amount") - alloc).cast("decimal(38,2)").alias("gap"),
    )


def commitment_total_check(funds: DataFrame, commitments: DataFrame) -> DataFrame:
    """Each fund's commitments against its stated size, and their shares against one."""
    sums = distinct_commitments(commitments).groupBy("FundID").agg(
        F.count(F.lit(1)).alias("commitment_count"),
        F.sum("CommitmentAmount").alias("committed"),
        F.sum("CommitmentPctOfFund").alias("pct_total"),
    )
    joined = distinct_funds(funds).select("FundID", "FundSize").join(sums, "FundID", "left")
    committed = F.coalesce(F.col("committed"), F.lit(0)).cast("decimal(38,2)")
    return joined.select(
        F.col("FundID").alias("fund_id"),
        F.col("FundSize").alias("fund_size"),
        F.coalesce(F.col("commitment_count"), F.lit(0)).cast("bigint").alias("commitment_count"),
        committed.alias("committed"),
        (F.col("FundSize") - committed).cast("decimal(38,2)").alias("difference"),
        F.coalesce(F.col("pct_total"), F.lit(0)).cast("decimal(38,10)").alias("pct_total"),
    )


def investor_statement(investor_cashflows: DataFrame, commitments: DataFrame, nav: DataFrame) -> DataFrame:
    """LP capital statement per investor, fund and valuation period (native currency).

    Builds on the capital account at each valuation (commitments in force,
    cumulative contributions and distributions by DateKey, NAV share from the
    summed CommitmentPctOfFund) and differences it against the pair's previous
    valuation (next smaller ValuationDateKey, ties by NAVID; the first period
    opens at zero).  period_fees counts the paid-in part of FEE and EXPENSE
    allocations, which is included in period_contributions.  value_change =
    closing - opening NAV share - contributions + distributions.
    """
    rolled = capital_rollup(investor_cashflows, commitments, nav)
    closing = rolled.select("*", money_times_share("NAV", "pct").alias("nav_share"))
    previous = Window.partitionBy("InvestorID", "FundID").orderBy(
        F.col("valuation_date_key").asc_nulls_first(), F.col("nav_id").asc()
    )
    lagged = closing.select(
        "*", *[F.lag(c).over(previous).alias(f"_prev_{c}") for c in ("nav_share", "contributions", "distributions", "fees")]
    )
    return lagged.selectExpr(
        "InvestorID AS investor_id", "FundID AS fund_id", "nav_id", "valuation_date_key",
        "CAST(coalesce(_prev_nav_share, 0) AS decimal(38,2)) AS opening_nav_share",
        "CAST(contributions - coalesce(_prev_contributions, 0) AS decimal(38,2)) AS period_contributions",
        "CAST(fees - coalesce(_prev_fees, 0) AS decimal(38,2)) AS period_fees",
        "CAST(distributions - coalesce(_prev_distributions, 0) AS decimal(38,2)) AS period_distributions",
        "nav_share AS closing_nav_share",
    ).selectExpr(
        "*",
        "CAST(closing_nav_share - opening_nav_share - period_contributions + period_distributions AS decimal(38,2))"
        " AS value_change",
    )
