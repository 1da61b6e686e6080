"""Intermediate layer: enriched cashflows, the J-curve, point-in-time snapshots
and rate-of-return inputs.

These models compare parsed dates (a flow with an invalid key never matches a
valuation), unlike the mart, which compares integer keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navline.functions.money import distribution_part, paid_in_part
from navline.operators.asof import cumulative_asof
from navline.operators.current import current_cashflows, current_valuations, distinct_funds
from navline.operators.rangejoin import DEFAULT_PAIRS_PER_TASK, bounded_pairs
from navline.plans.staging import stg_cashflows, stg_funds, stg_nav

ACTUAL_CASHFLOW = "ACTUAL_CASHFLOW"
TERMINAL_NAV = "TERMINAL_NAV"


def _fund_names(funds: DataFrame) -> DataFrame:
    return stg_funds(distinct_funds(funds)).select("fund_id", "fund_name", "vintage_year")


def int_fund_cashflows(cashflows: DataFrame, funds: DataFrame) -> DataFrame:
    """Each current cashflow with its fund's name and vintage."""
    flows = stg_cashflows(current_cashflows(cashflows))
    named = flows.join(_fund_names(funds), "fund_id", "left")
    return named.select(
        "cashflow_id",
        "fund_id",
        "fund_name",
        "vintage_year",
        "cashflow_date",
        "cashflow_type",
        F.col("amount").alias("signed_amount"),
    )


def j_curve(cashflows: DataFrame, funds: DataFrame) -> DataFrame:
    """Daily net native cashflow per fund and its running total from the first active day.

    The daily aggregate bounds each fund's window partition by its number of
    active days, so a fund with a third of all events still windows only a few
    thousand rows.
    """
    flows = stg_cashflows(current_cashflows(cashflows))
    daily = flows.groupBy("fund_id", "cashflow_date").agg(
        F.sum("amount").cast("decimal(38,2)").alias("net_cashflow_amount")
    )
    running = Window.partitionBy("fund_id").orderBy(F.col("cashflow_date").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    curve = daily.withColumn(
        "cumulative_net_cashflow", F.sum("net_cashflow_amount").over(running).cast("decimal(38,2)")
    )
    return curve.join(_fund_names(funds), "fund_id", "left").select(
        "fund_id", "fund_name", "vintage_year", "cashflow_date", "net_cashflow_amount", "cumulative_net_cashflow"
    )


def snapshot_measures(amount: str = "amount", amount_chf: str = "amount_chf") -> dict:
    """The six cumulative measures, each currency split by its own sign."""
    return {
        "cumulative_paid_in": paid_in_part(amount),
        "cumulative_distributions": distribution_part(amount),
        "cumulative_paid_in_chf": paid_in_part(amount_chf),
        "cumulative_distributions_chf": distribution_part(amount_chf),
    }


def int_fund_performance_snapshots(nav: DataFrame, cashflows: DataFrame, funds: DataFrame) -> DataFrame:
    snaps = stg_nav(current_valuations(nav))
    flows = stg_cashflows(current_cashflows(cashflows)).select("fund_id", "cashflow_date", "amount", "amount_chf")
    rolled = cumulative_asof(snaps, flows, "fund_id", "valuation_date", "cashflow_date", snapshot_measures())
    fund = stg_funds(distinct_funds(funds)).select(
        "fund_id",
        "fund_name",
        "vintage_year",
        "strategy",
        "sub_strategy",
        "geography",
        "manager",
        F.col("status").alias("fund_status"),
        "fund_size",
        "fund_size_chf_final_close",
    )
    return rolled.join(fund, "fund_id", "left").select(
        "nav_id",
        "fund_id",
        "fund_code",
        "valuation_date_key",
        "valuation_date",
        "quarter_end",
        "quarter_sequence",
        "fund_name",
        "vintage_year",
        "strategy",
        "sub_strategy",
        "geography",
        "manager",
        "fund_status",
        "currency",
        "fund_size",
        "nav_amount",
        "unfunded_commitment",
        "cumulative_paid_in",
        "cumulative_distributions",
        (F.col("cumulative_distributions") - F.col("cumulative_paid_in")).cast("decimal(38,2)").alias(
            "cumulative_net_cashflow"
        ),
        "fund_size_chf_final_close",
        "fx_rate_to_chf",
        "nav_amount_chf",
        "unfunded_commitment_chf",
        "cumulative_paid_in_chf",
        "cumulative_distributions_chf",
        (F.col("cumulative_distributions_chf") - F.col("cumulative_paid_in_chf")).cast("decimal(38,2)").alias(
            "cumulative_net_cashflow_chf"
        ),
        "valuation_status",
    )


IRR_INPUT_COLUMNS = (
    "nav_id",
    "fund_id",
    "fund_name",
    "vintage_year",
    "valuation_date",
    "quarter_sequence",
    "irr_event_date",
    "irr_cashflow_amount_chf",
    "irr_row_type",
)


def irr_inputs(
    nav: DataFrame, cashflows: DataFrame, funds: DataFrame, pairs_per_task: int = DEFAULT_PAIRS_PER_TASK
) -> DataFrame:
    """Every earlier actual CHF flow of each valuation, plus the valuation's NAV as a terminal flow.

    The output is the set of (valuation, earlier flow) pairs, so it is built by
    ``bounded_pairs``, which splits a fund with very many flows over several tasks.
    Fund names are joined onto the valuations before pairing, so the pairs
    themselves are never shuffled by fund.
    """
    snaps = (
        stg_nav(current_valuations(nav))
        .select("nav_id", "fund_id", "valuation_date", "quarter_sequence", "nav_amount_chf")
        .join(_fund_names(funds), "fund_id", "left")
    )
    flows = stg_cashflows(current_cashflows(cashflows)).select(
        "fund_id", "cashflow_id", F.col("cashflow_date").alias("irr_event_date"),
        F.col("amount_chf").alias("irr_cashflow_amount_chf"),
    )
    pairs = bounded_pairs(
        snaps.drop("nav_amount_chf"), flows, "fund_id", "valuation_date", "irr_event_date",
        spread_by=["cashflow_id"], pairs_per_task=pairs_per_task,
        counted=(nav.select(F.col("FundID").alias("fund_id")), cashflows.select(F.col("FundID").alias("fund_id"))),
    )
    actual = pairs.select(
        "nav_id", "fund_id", "fund_name", "vintage_year", "valuation_date", "quarter_sequence", "irr_event_date",
        "irr_cashflow_amount_chf", F.lit(ACTUAL_CASHFLOW).alias("irr_row_type"),
    )
    terminal = snaps.select(
        "nav_id", "fund_id", "fund_name", "vintage_year", "valuation_date", "quarter_sequence",
        F.col("valuation_date").alias("irr_event_date"),
        F.col("nav_amount_chf").alias("irr_cashflow_amount_chf"),
        F.lit(TERMINAL_NAV).alias("irr_row_type"),
    )
    return actual.unionByName(terminal).select(*IRR_INPUT_COLUMNS)
