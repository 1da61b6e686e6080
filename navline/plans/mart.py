"""Quarterly fund performance mart and the earlier legacy report.

The mart has one row per current valuation: cumulative paid-in and
distributions to date in native currency and CHF, NAV, total value, value
creation, fund-size ratios, DPI, RVPI, TVPI and the break-even flag, with fund
and calendar descriptors.

Physical plan: current cashflows are netted per (fund, date key) with a partial
aggregate; the netted days and the valuations are windowed once per fund
(``cumulative_asof``); fund descriptors are then joined on the fund key, and
the fixed-size calendar is joined last.  No valuation x flow pairs are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navline.functions.money import money_sql as m
from navline.functions.money import ratio_sql as r
from navline.operators.asof import cumulative_asof

MART_COLUMNS = (
    "nav_id", "fund_id", "valuation_date_key", "valuation_date", "quarter_end", "quarter_sequence",
    "calendar_year", "quarter_label", "quarter_number", "year_quarter", "year_month", "month_number",
    "month_name", "fund_code", "fund_name", "vintage_year", "strategy", "sub_strategy", "geography",
    "sector_focus", "manager", "domicile", "fund_status", "base_currency", "reporting_currency", "fund_size",
    "fund_size_chf_final_close", "first_close_date", "final_close_date", "investment_period_years",
    "fund_life_years", "currency", "nav_amount", "unfunded_commitment", "cumulative_paid_in",
    "cumulative_distributions", "cumulative_net_cashflow", "total_value", "value_creation", "fx_rate_to_chf",
    "nav_amount_chf", "unfunded_commitment_chf", "cumulative_paid_in_chf", "cumulative_distributions_chf",
    "cumulative_net_cashflow_chf", "total_value_chf", "value_creation_chf", "paid_in_pct_of_fund_size",
    "paid_in_pct_of_fund_size_chf", "nav_pct_of_fund_size", "nav_pct_of_fund_size_chf",
    "unfunded_pct_of_fund_size", "unfunded_pct_of_fund_size_chf", "total_value_pct_of_fund_size",
    "total_value_pct_of_fund_size_chf", "dpi", "rvpi", "tvpi", "break_even_flag", "valuation_status",
)

FUND_DESCRIPTORS = (
    "fund_id", "fund_code", "fund_name", "vintage_year", "strategy", "sub_strategy", "geography", "sector_focus",
    "manager", "domicile", "fund_status", "base_currency", "reporting_currency", "fund_size",
    "fund_size_chf_final_close", "first_close_date", "final_close_date", "investment_period_years", "fund_life_years",
)

CALENDAR = (
    "date_id AS valuation_date_key", "calendar_year", "quarter_label", "quarter_number", "year_quarter", "year_month",
    "month_number", "month_name",
)

_P, _D = "cumulative_paid_in", "cumulative_distributions"
_PC, _DC = "cumulative_paid_in_chf", "cumulative_distributions_chf"
_TOTAL = f"nav_amount + {_D}"
_TOTAL_CHF = f"nav_amount_chf + {_DC}"

METRICS = (
    f"{m(f'{_D} - {_P}')} AS cumulative_net_cashflow",
    f"{m(_TOTAL)} AS total_value",
    f"{m(f'{_TOTAL} - {_P}')} AS value_creation",
    f"{m(f'{_DC} - {_PC}')} AS cumulative_net_cashflow_chf",
    f"{m(_TOTAL_CHF)} AS total_value_chf",
    f"{m(f'{_TOTAL_CHF} - {_PC}')} AS value_creation_chf",
    f"{r(_P, 'fund_size')} AS paid_in_pct_of_fund_size",
    f"{r(_PC, 'fund_size_chf_final_close')} AS paid_in_pct_of_fund_size_chf",
    f"{r('nav_amount', 'fund_size')} AS nav_pct_of_fund_size",
    f"{r('nav_amount_chf', 'fund_size_chf_final_close')} AS nav_pct_of_fund_size_chf",
    f"{r('unfunded_commitment', 'fund_size')} AS unfunded_pct_of_fund_size",
    f"{r('unfunded_commitment_chf', 'fund_size_chf_final_close')} AS unfunded_pct_of_fund_size_chf",
    f"{r(m(_TOTAL), 'fund_size')} AS total_value_pct_of_fund_size",
    f"{r(m(_TOTAL_CHF), 'fund_size_chf_final_close')} AS total_value_pct_of_fund_size_chf",
    f"{r(_DC, _PC)} AS dpi",
    f"{r('nav_amount_chf', _PC)} AS rvpi",
    f"{r(m(_TOTAL_CHF), _PC)} AS tvpi",
    f"CASE WHEN {_PC} > 0 AND {m(_TOTAL_CHF)} >= {_PC} THEN 1 ELSE 0 END AS break_even_flag",
)


def mart_fund_quarterly_performance(
    fact_nav: DataFrame, fact_cashflows: DataFrame, dim_fund: DataFrame, dim_date: DataFrame
) -> DataFrame:
    snaps = fact_nav.selectExpr(
        "nav_id", "fund_id", "date_id AS valuation_date_key", "valuation_date", "quarter_end", "quarter_sequence",
        "currency", "nav_amount", "unfunded_commitment", "fx_rate_to_chf", "nav_amount_chf",
        "unfunded_commitment_chf", "valuation_status",
    )
    flows = fact_cashflows.select(
        "fund_id", "date_id", "paid_in_amount", "distribution_amount", "paid_in_amount_chf", "distribution_amount_chf"
    )
    rolled = cumulative_asof(
        snaps, flows, "fund_id", "valuation_date_key", "date_id",
        {
            _P: F.col("paid_in_amount"),
            _D: F.col("distribution_amount"),
            _PC: F.col("paid_in_amount_chf"),
            _DC: F.col("distribution_amount_chf"),
        },
    )
    joined = rolled.join(dim_fund.select(*FUND_DESCRIPTORS), "fund_id", "left").join(
        dim_date.selectExpr(*CALENDAR), "valuation_date_key", "left"
    )
    return joined.selectExpr("*", *METRICS).select(*MART_COLUMNS)


LEGACY_METRICS = (
    f"{m(_TOTAL_CHF)} AS total_value_chf",
    f"CASE WHEN {_PC} <> 0 THEN {m(f'{m(_TOTAL_CHF)} - {_PC}')} END AS value_creation_chf",
    f"{r(_DC, _PC)} AS dpi",
    f"{r('nav_amount_chf', _PC)} AS rvpi",
    f"{r(m(_TOTAL_CHF), _PC)} AS tvpi",
    f"coalesce({_PC} > 0 AND {m(_TOTAL_CHF)} >= {_PC}, false) AS break_even_flag",
    f"{r(_PC, 'fund_size_chf_final_close')} AS paid_in_pct_of_fund_size_chf",
    f"{r('nav_amount_chf', 'fund_size_chf_final_close')} AS nav_pct_of_fund_size_chf",
)


def mart_performance_legacy(snapshots: DataFrame) -> DataFrame:
    """The earlier CHF report over ``int_fund_performance_snapshots``.

    Differs from the mart: value creation is NULL at zero paid-in, the flag is a
    boolean, only two fund-size ratios exist and dates are compared parsed.
    """
    base = [c for c in snapshots.columns if c != "valuation_status"]
    return snapshots.selectExpr(*base, *LEGACY_METRICS, "valuation_status")
