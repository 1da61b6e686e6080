"""Star schema: three dimensions and three facts.

Facts hold only current deliveries (the latest LoadedAt per id), dimensions one
row per id.  Cashflow facts carry the sign split in both currencies so that
downstream rollups are plain sums.  Each builder is a lazy DataFrame; storing
them is the job of ``publish_star``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from navline.functions.dates import date_from_key_sql as d
from navline.functions.money import distribution_sql, paid_in_sql
from navline.operators.current import (
    current_cashflows,
    current_valuations,
    distinct_by_key,
    distinct_commitments,
    distinct_funds,
)
from navline.plans.staging import STG_FUNDS, stg_cashflows, stg_nav

DIM_DATE = [
    "DateKey AS date_id", f"{d('DateKey')} AS full_date", "DayNumber AS day_number", "DayName AS day_name",
    "DayOfWeekISO AS day_of_week_iso", "WeekOfYear AS week_of_year", "Month AS month_number",
    "MonthName AS month_name", "MonthShort AS month_short", "Quarter AS quarter_label", "QuarterNum AS quarter_number",
    "Year AS calendar_year", "YearQuarter AS year_quarter", "YearMonth AS year_month",
    "MonthStartFlag AS month_start_flag", "MonthEndFlag AS month_end_flag", "QuarterStartFlag AS quarter_start_flag",
    "QuarterEndFlag AS quarter_end_flag", "YearStartFlag AS year_start_flag", "YearEndFlag AS year_end_flag",
    "IsWeekendFlag AS is_weekend_flag",
]

DIM_INVESTOR = [
    "InvestorID AS investor_id", "InvestorCode AS investor_code", "InvestorName AS investor_name",
    "InvestorType AS investor_type", "InvestorChannel AS investor_channel", "Region AS region", "Country AS country",
    "BaseCurrency AS base_currency", "CommitmentBucket AS commitment_bucket",
    "RelationshipStartYear AS relationship_start_year", "OnboardingOffice AS onboarding_office",
    "ESGPreference AS esg_preference", "TaxStatus AS tax_status", "InvestorStatus AS investor_status",
]

FACT_CASHFLOWS = [
    "cashflow_id", "cashflow_ref", "fund_id", "cashflow_date_key AS date_id", "notice_date_key AS notice_date_id",
    "due_date_key AS due_date_id", "asset_id", "asset_code", "cashflow_date", "notice_date", "due_date",
    "cashflow_type", "cashflow_category", "amount", "currency", "fx_rate_to_chf", "amount_chf",
    f"{paid_in_sql('amount')} AS paid_in_amount", f"{distribution_sql('amount')} AS distribution_amount",
    f"{paid_in_sql('amount_chf')} AS paid_in_amount_chf", f"{distribution_sql('amount_chf')} AS distribution_amount_chf",
    "amount AS signed_amount", "amount_chf AS signed_amount_chf", "quarter", "status", "batch_id", "loaded_at",
]

FACT_NAV = [
    "nav_id", "fund_id", "valuation_date_key AS date_id", "valuation_date", "quarter_end", "quarter_sequence",
    "nav_amount", "unfunded_commitment", "currency", "fx_rate_to_chf", "nav_amount_chf", "unfunded_commitment_chf",
    "valuation_status", "loaded_at",
]

FACT_COMMITMENTS = [
    "CommitmentID AS commitment_id", "CommitmentRef AS commitment_ref", "FundID AS fund_id",
    "InvestorID AS investor_id", "CommitmentDateKey AS date_id", f"{d('CommitmentDateKey')} AS commitment_date",
    "CommitmentAmount AS commitment_amount", "CommitmentCurrency AS commitment_currency",
    "FXRateToCHF AS fx_rate_to_chf", "CommitmentAmountCHF AS commitment_amount_chf",
    "CommitmentPctOfFund AS commitment_pct_of_fund", "ClosingRound AS closing_round",
    "CommitmentStatus AS commitment_status", "SideLetterFlag AS side_letter_flag",
    "MostFavoredNationFlag AS most_favored_nation_flag", "CoInvestmentRightsFlag AS co_investment_rights_flag",
    "FeeTermsBucket AS fee_terms_bucket", "RecordSource AS record_source",
]


def dim_fund(funds: DataFrame) -> DataFrame:
    columns = [c.replace("Status AS status", "Status AS fund_status") for c in STG_FUNDS]
    return distinct_funds(funds).selectExpr(*columns)


def dim_date(date_dim: DataFrame) -> DataFrame:
    return date_dim.selectExpr(*DIM_DATE)


def dim_investor(investors: DataFrame) -> DataFrame:
    return distinct_by_key(investors, "InvestorID").selectExpr(*DIM_INVESTOR)


def fact_cashflows(cashflows: DataFrame) -> DataFrame:
    return stg_cashflows(current_cashflows(cashflows)).selectExpr(*FACT_CASHFLOWS)


def fact_nav(nav: DataFrame) -> DataFrame:
    return stg_nav(current_valuations(nav)).selectExpr(*FACT_NAV)


def fact_commitments(commitments: DataFrame) -> DataFrame:
    return distinct_commitments(commitments).selectExpr(*FACT_COMMITMENTS)


STAR_TABLES = ("dim_fund", "dim_date", "dim_investor", "fact_cashflows", "fact_nav", "fact_commitments")


def build_star(raw) -> dict[str, DataFrame]:
    """The six star tables from a ``RawTables``, as lazy DataFrames."""
    return {
        "dim_fund": dim_fund(raw.funds),
        "dim_date": dim_date(raw.date_dim),
        "dim_investor": dim_investor(raw.investors),
        "fact_cashflows": fact_cashflows(raw.cashflows),
        "fact_nav": fact_nav(raw.nav),
        "fact_commitments": fact_commitments(raw.commitments),
    }
