"""Staging layer: raw extracts renamed to snake_case, dates rebuilt from keys.

Staging keeps every delivered row (repeats, corrections and restatements
included) and changes no value; it only renames, drops the spreadsheet serial
dates and parses the ``yyyyMMdd`` keys.  All three are plain projections, so
Catalyst prunes them into whichever scan reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from navline.functions.dates import date_from_key_sql as d

STG_FUNDS = [
    "FundID AS fund_id", "FundCode AS fund_code", "FundName AS fund_name", "VintageYear AS vintage_year",
    "Strategy AS strategy", "SubStrategy AS sub_strategy", "Geography AS geography", "SectorFocus AS sector_focus",
    "BaseCurrency AS base_currency", "ReportingCurrency AS reporting_currency", "FundSize AS fund_size",
    f"{d('FundSizeFXDateKey')} AS fund_size_fx_date", "FundSizeFXRateToCHF AS fund_size_fx_rate_to_chf",
    "FundSizeCHFAtFinalClose AS fund_size_chf_final_close", f"{d('FirstCloseDateKey')} AS first_close_date",
    f"{d('FinalCloseDateKey')} AS final_close_date", "InvestmentPeriodYears AS investment_period_years",
    "FundLifeYears AS fund_life_years", "MgmtFeeRateIP AS mgmt_fee_rate_ip",
    "MgmtFeeRatePostIP AS mgmt_fee_rate_post_ip", "CarryRate AS carry_rate",
    "PreferredReturnRate AS preferred_return_rate", "CommitmentStyle AS commitment_style", "Manager AS manager",
    "Domicile AS domicile", "Status AS status", "ESGArticle AS esg_article",
]

STG_CASHFLOWS = [
    "CashflowID AS cashflow_id", "CashflowRef AS cashflow_ref", "FundID AS fund_id", "FundCode AS fund_code",
    "AssetID AS asset_id", "AssetCode AS asset_code", "DateKey AS cashflow_date_key", f"{d('DateKey')} AS cashflow_date",
    "NoticeDateKey AS notice_date_key", f"{d('NoticeDateKey')} AS notice_date", "DueDateKey AS due_date_key",
    f"{d('DueDateKey')} AS due_date", "Type AS cashflow_type", "CashflowCategory AS cashflow_category",
    "Amount AS amount", "Currency AS currency", "FXRateToCHF AS fx_rate_to_chf", "AmountCHF AS amount_chf",
    "Quarter AS quarter", "Status AS status", "BatchID AS batch_id", "LoadedAt AS loaded_at",
]

STG_NAV = [
    "NAVID AS nav_id", "FundID AS fund_id", "FundCode AS fund_code", "ValuationDateKey AS valuation_date_key",
    f"{d('ValuationDateKey')} AS valuation_date", "QuarterEnd AS quarter_end", "QuarterSequence AS quarter_sequence",
    "NAV AS nav_amount", "UnfundedCommitment AS unfunded_commitment", "Currency AS currency",
    "FXRateToCHF AS fx_rate_to_chf", "NAVCHF AS nav_amount_chf", "UnfundedCommitmentCHF AS unfunded_commitment_chf",
    "ValuationStatus AS valuation_status", "LoadedAt AS loaded_at",
]


def stg_funds(funds: DataFrame) -> DataFrame:
    return funds.selectExpr(*STG_FUNDS)


def stg_cashflows(cashflows: DataFrame) -> DataFrame:
    return cashflows.selectExpr(*STG_CASHFLOWS)


def stg_nav(nav: DataFrame) -> DataFrame:
    return nav.selectExpr(*STG_NAV)
