"""How funds draw capital: campaigns of calls, the pace over the last year, and what later investors owe for earlier calls.

Calls are netted per fund and day first, with aggregates that combine before the shuffle, so the windows of a fund
with any number of calls run over its days alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navline.functions.dates import date_from_key
from navline.functions.money import CUMULATIVE, distribution_part, money_times_share, paid_in_part, safe_ratio
from navline.operators.asof import cumulative_asof
from navline.operators.current import current_cashflows, distinct_commitments, distinct_funds


def _daily_calls(cashflows: DataFrame, amount: str) -> DataFrame:
    """(FundID, day, calls, called): each fund's current cashflows with a negative ``amount``, per day."""
    calls = current_cashflows(cashflows).where(f"FundID IS NOT NULL AND {amount} < 0")
    return (
        calls.select("FundID", date_from_key("DateKey").alias("day"), F.expr(f"-{amount}").alias("paid")).where("day IS NOT NULL")
        .groupBy("FundID", "day").agg(F.count(F.lit(1)).alias("calls"), F.sum("paid").cast(CUMULATIVE).alias("called"))
    )


def call_campaigns(cashflows: DataFrame, quiet_days: int = 30) -> DataFrame:
    """Each fund's calls in campaigns: a call less than ``quiet_days`` days after the one before belongs to its campaign."""
    daily = _daily_calls(cashflows, "Amount").withColumn("at", F.to_timestamp_ntz("day"))
    gap = f"{quiet_days * 24 - 12} hours"  # between the last day that joins and the first that separates
    campaigns = daily.groupBy("FundID", F.session_window("at", gap)).agg(
        F.min("day").alias("start_date"), F.max("day").alias("end_date"),
        F.sum("calls").alias("call_count"), F.sum("called").cast(CUMULATIVE).alias("called"),
    )
    previous = F.lag("end_date").over(Window.partitionBy("FundID").orderBy("start_date"))
    return campaigns.select(
        F.col("FundID").alias("fund_id"), "start_date", "end_date", "call_count", "called",
        F.datediff("start_date", previous).alias("pause_days"),
    )


def rolling_call_pace(cashflows: DataFrame, funds: DataFrame, days: int = 365) -> DataFrame:
    """CHF called over the trailing ``days`` days at each day with a call, the fund's peak, and the share of its size."""
    fund = Window.partitionBy("FundID")
    trailing = fund.orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    paced = _daily_calls(cashflows, "AmountCHF").withColumn("recent", F.sum("called").over(trailing).cast(CUMULATIVE))
    paced = paced.withColumn("peak", F.max("recent").over(fund))
    sizes = distinct_funds(funds).select("FundID", "FundSizeCHFAtFinalClose")
    return paced.join(sizes, "FundID", "left").select(
        F.col("FundID").alias("fund_id"), F.col("day").alias("call_date"), F.col("called").alias("called_chf"),
        F.col("recent").alias("called_365d_chf"), F.col("peak").alias("peak_365d_chf"),
        safe_ratio("recent", "FundSizeCHFAtFinalClose").alias("share_of_fund_size"),
    )


def closing_equalisation(commitments: DataFrame, cashflows: DataFrame) -> DataFrame:
    """For each commitment made after money had moved: its share of the earlier calls, less that of earlier distributions."""
    flows = current_cashflows(cashflows).where(F.col("Amount").isNotNull() & date_from_key("DateKey").isNotNull())
    joined = distinct_commitments(commitments).select(
        "CommitmentID", "FundID", "InvestorID", "CommitmentPctOfFund", (F.col("CommitmentDateKey") - 1).alias("before")
    )
    missed = cumulative_asof(joined, flows, "FundID", "before", "DateKey", {
        "flows": F.lit(1), "paid": paid_in_part("Amount"), "distributed": distribution_part("Amount"),
    }).where("flows > 0")
    return missed.select(
        F.col("CommitmentID").alias("commitment_id"), F.col("FundID").alias("fund_id"), F.col("InvestorID").alias("investor_id"),
        F.col("flows").cast("long").alias("missed_flows"), money_times_share("paid", "CommitmentPctOfFund").alias("missed_paid_in"),
        money_times_share("distributed", "CommitmentPctOfFund").alias("missed_distributions"),
    ).withColumn("amount_due", (F.col("missed_paid_in") - F.col("missed_distributions")).cast(CUMULATIVE))
