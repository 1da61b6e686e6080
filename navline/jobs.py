"""Runnable jobs: each takes a SparkSession and the folder holding the raw
extracts (one ``<table>.parquet`` per raw table) and returns a lazy DataFrame.

These are thin: they read the raw tables with their declared schemas and call
the DataFrame-to-DataFrame plans in ``navline.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import os

from navline.plans import assets, fx, intermediate, investors, mart, outlook, performance, quality, reports, staging
from navline.plans import calendar, closing, drawdowns, horizons, register, star, versions, warehouse
from navline.sources.extracts import RawTables
from navline.sources.landing import land_from_folder
from navline.sources.store import TableStore, session_root, source_scope
from navline.streaming import deliveries, incremental, matching, quarter_flows


def _raw(spark: SparkSession, folder: str) -> RawTables:
    return RawTables(spark, folder)


def _store(spark: SparkSession, folder: str) -> TableStore:
    """Stored tables of jobs fed from ``folder``, under the session's warehouse directory."""
    return TableStore(spark, session_root(spark, source_scope(spark, folder)))


# Staging -----------------------------------------------------------------

def stg_funds(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_funds(_raw(spark, folder).funds)


def stg_cashflows(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_cashflows(_raw(spark, folder).cashflows)


def stg_nav(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_nav(_raw(spark, folder).nav)


# Star schema -------------------------------------------------------------

def dim_fund(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.store_star_table(_store(spark, folder), _raw(spark, folder), "dim_fund")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.store_star_table(_store(spark, folder), _raw(spark, folder), "dim_date")


def dim_investor(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.store_star_table(_store(spark, folder), _raw(spark, folder), "dim_investor")


def fact_cashflows(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.store_star_table(_store(spark, folder), _raw(spark, folder), "fact_cashflows")


def fact_nav(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.store_star_table(_store(spark, folder), _raw(spark, folder), "fact_nav")


def fact_commitments(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.store_star_table(_store(spark, folder), _raw(spark, folder), "fact_commitments")


# Intermediate ------------------------------------------------------------

def int_fund_cashflows(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return intermediate.int_fund_cashflows(raw.cashflows, raw.funds)


def j_curve(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return intermediate.j_curve(raw.cashflows, raw.funds)


def int_fund_performance_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return intermediate.int_fund_performance_snapshots(raw.nav, raw.cashflows, raw.funds)


def irr_inputs(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return intermediate.irr_inputs(raw.nav, raw.cashflows, raw.funds)


# Mart --------------------------------------------------------------------

def mart_from_raw(raw: RawTables) -> DataFrame:
    return mart.mart_fund_quarterly_performance(
        star.fact_nav(raw.nav), star.fact_cashflows(raw.cashflows), star.dim_fund(raw.funds), star.dim_date(raw.date_dim)
    )


def mart_fund_quarterly_performance(spark: SparkSession, folder: str) -> DataFrame:
    return mart_from_raw(_raw(spark, folder))


def mart_performance_legacy(spark: SparkSession, folder: str) -> DataFrame:
    return mart.mart_performance_legacy(int_fund_performance_snapshots(spark, folder))


# Reports -----------------------------------------------------------------

def raw_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.raw_row_counts(_raw(spark, folder).all())


def raw_preview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.raw_preview(_raw(spark, folder).cashflows)


def funds_preview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.first_rows(_raw(spark, folder).funds, "FundID")


def investor_cashflows_preview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.first_rows(_raw(spark, folder).investor_cashflows, "InvestorCashflowID")


def j_curve_preview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.j_curve_preview(j_curve(spark, folder))


def latest_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_scorecard(mart_fund_quarterly_performance(spark, folder))


def irr_inputs_for_fund(spark: SparkSession, folder: str) -> DataFrame:
    return reports.irr_inputs_for_fund(irr_inputs(spark, folder))


def tvpi_identity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tvpi_identity(mart_fund_quarterly_performance(spark, folder))


def mart_preview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.mart_preview(mart_fund_quarterly_performance(spark, folder))


def mart_preview_rounded(spark: SparkSession, folder: str) -> DataFrame:
    return reports.mart_preview_rounded(mart_fund_quarterly_performance(spark, folder))


# Performance analytics ----------------------------------------------------

def xirr_by_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return performance.xirr_by_snapshot(raw.nav, raw.cashflows)


def j_curve_milestones(spark: SparkSession, folder: str) -> DataFrame:
    return performance.j_curve_milestones(j_curve(spark, folder), mart_fund_quarterly_performance(spark, folder))


def nav_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return performance.nav_bridge(mart_fund_quarterly_performance(spark, folder))


def portfolio_overview(spark: SparkSession, folder: str) -> DataFrame:
    return performance.portfolio_overview(mart_fund_quarterly_performance(spark, folder))


def portfolio_by_attribute(spark: SparkSession, folder: str) -> DataFrame:
    return performance.portfolio_by_attribute(mart_fund_quarterly_performance(spark, folder))


def carried_interest_accrual(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return outlook.carried_interest_accrual(raw.nav, raw.cashflows, raw.funds)


def performance_as_published(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return outlook.performance_as_published(raw.nav, raw.cashflows)


def liquidity_forecast(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return outlook.liquidity_forecast(raw.funds, raw.cashflows)


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return horizons.forecast_backtest(raw.funds, raw.cashflows)


def pooled_horizon_returns(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return horizons.pooled_horizon_returns(raw.nav, raw.cashflows, raw.funds)


def monthly_nav_estimate(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return horizons.monthly_nav_estimate(raw.nav, raw.cashflows, raw.fx_rates)


def investor_look_through(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return outlook.investor_look_through(raw.commitments, raw.assets, raw.asset_snapshots)


def vintage_cohort_curves(spark: SparkSession, folder: str) -> DataFrame:
    return performance.vintage_cohort_curves(mart_fund_quarterly_performance(spark, folder))


def tvpi_peer_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return performance.tvpi_peer_quartiles(mart_fund_quarterly_performance(spark, folder))


def approx_tvpi_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return performance.approx_tvpi_percentiles(mart_fund_quarterly_performance(spark, folder))


def top_funds_by_tvpi(spark: SparkSession, folder: str) -> DataFrame:
    return performance.top_funds_by_tvpi(mart_fund_quarterly_performance(spark, folder))


def currency_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return performance.currency_exposure(mart_fund_quarterly_performance(spark, folder))


def cashflows_by_date_role(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return performance.cashflows_by_date_role(raw.cashflows, raw.date_dim)


def cashflow_type_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return performance.cashflow_type_pivot(_raw(spark, folder).cashflows)


def fee_load_by_fund(spark: SparkSession, folder: str) -> DataFrame:
    return performance.fee_load_by_fund(_raw(spark, folder).cashflows)


def unfunded_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return performance.unfunded_reconciliation(mart_from_raw(raw), raw.commitments)


def late_cashflow_impact(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return performance.late_cashflow_impact(raw.nav, raw.cashflows)


# Investors -----------------------------------------------------------------

def allocate_to_investors(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return investors.allocate_to_investors(raw.cashflows, raw.commitments)


def commitment_investor_ranks(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return investors.commitment_investor_ranks(raw.commitments, raw.investors)


def fund_investor_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return investors.fund_investor_concentration(_raw(spark, folder).commitments)


def fundraising_progress(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return investors.fundraising_progress(raw.commitments, raw.funds)


def investor_capital_accounts(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return investors.investor_capital_accounts(raw.investor_cashflows, raw.commitments, raw.nav)


def investor_statement(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return investors.investor_statement(raw.investor_cashflows, raw.commitments, raw.nav)


def investor_performance(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return investors.investor_performance(raw.investor_cashflows, raw.commitments, raw.nav)


def investor_xirr(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return investors.investor_xirr(raw.investor_cashflows, raw.commitments, raw.nav)


def investor_allocation_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return investors.investor_allocation_reconciliation(raw.cashflows, raw.investor_cashflows)


def commitment_total_check(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return investors.commitment_total_check(raw.funds, raw.commitments)


# Assets and FX -----------------------------------------------------------

def asset_moic(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return assets.asset_moic(raw.asset_snapshots, raw.assets)


def asset_gross_irr(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return assets.asset_gross_irr(raw.cashflows, raw.asset_snapshots, raw.assets)


def asset_realizations(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return assets.asset_realizations(raw.assets, raw.asset_snapshots)


def asset_snapshot_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return assets.asset_snapshot_gaps(_raw(spark, folder).asset_snapshots)


def asset_vs_fund_nav(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return assets.asset_vs_fund_nav(raw.nav, raw.asset_snapshots)


def exit_uplift(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return assets.exit_uplift(raw.assets, raw.asset_snapshots)


def manager_track_record(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return assets.manager_track_record(raw.funds, raw.assets, raw.asset_snapshots)


def assets_by_fund_phase(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return assets.assets_by_fund_phase(raw.assets, raw.funds)


def convert_to_chf(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return fx.convert_to_chf(raw.cashflows, raw.fx_rates)


def fx_effect_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return fx.fx_effect_bridge(_raw(spark, folder).nav)


def fx_rate_gaps(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return fx.fx_rate_gaps(raw.fx_rates, raw.cashflows)


# Data quality ----------------------------------------------------------------

def raw_contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.raw_contract_violations(_raw(spark, folder).all())


def key_integrity(spark: SparkSession, folder: str) -> DataFrame:
    return quality.key_integrity(_raw(spark, folder).all())


def nav_restatement_log(spark: SparkSession, folder: str) -> DataFrame:
    return quality.nav_restatement_log(_raw(spark, folder).nav)


# Landing -------------------------------------------------------------------

def land_funds(spark: SparkSession, folder: str) -> DataFrame:
    return land_from_folder(spark, _store(spark, folder), folder, "funds")


def land_investors(spark: SparkSession, folder: str) -> DataFrame:
    return land_from_folder(spark, _store(spark, folder), folder, "investors")


def land_commitments(spark: SparkSession, folder: str) -> DataFrame:
    return land_from_folder(spark, _store(spark, folder), folder, "commitments")


def land_cashflows(spark: SparkSession, folder: str) -> DataFrame:
    return land_from_folder(spark, _store(spark, folder), folder, "cashflows")


def land_investor_cashflows(spark: SparkSession, folder: str) -> DataFrame:
    return land_from_folder(spark, _store(spark, folder), folder, "investor_cashflows")


def land_nav(spark: SparkSession, folder: str) -> DataFrame:
    return land_from_folder(spark, _store(spark, folder), folder, "nav")


def land_assets(spark: SparkSession, folder: str) -> DataFrame:
    return land_from_folder(spark, _store(spark, folder), folder, "assets")


def land_asset_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return land_from_folder(spark, _store(spark, folder), folder, "asset_snapshots")


def land_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    return land_from_folder(spark, _store(spark, folder), folder, "fx_rates")


def land_date_dim(spark: SparkSession, folder: str) -> DataFrame:
    return land_from_folder(spark, _store(spark, folder), folder, "date_dim")


# Stored layers ---------------------------------------------------------------

def publish_star(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.publish_star(spark, _store(spark, folder), _raw(spark, folder))


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.build_warehouse(spark, _store(spark, folder), folder)


# Incremental and streaming ------------------------------------------------

def merge_cashflow_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.merge_cashflow_deliveries(_store(spark, folder), _raw(spark, folder).cashflows)


def stream_fund_quarter_flows(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder)
    checkpoint = store.checkpoint_location("fund_quarter_flows")
    source = os.path.join(folder, "cashflows*.parquet")
    return quarter_flows.run_fund_quarter_flows(spark, source, store, checkpoint)


def incremental_mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.refresh_mart(spark, _store(spark, folder), _raw(spark, folder))


def allocation_matching(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder)
    sources = [os.path.join(folder, f"{name}*.parquet") for name in ("cashflows", "investor_cashflows")]
    return matching.run_allocation_matching(spark, *sources, store, store.checkpoint_location("allocation_matching"))


def quarter_close(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    facts = star.fact_nav(raw.nav), star.fact_cashflows(raw.cashflows)
    return closing.close_quarter(_store(spark, folder), 20251231, raw.funds, *facts, raw.assets, raw.asset_snapshots)


def version_changes(spark: SparkSession, folder: str) -> DataFrame:
    return versions.version_changes(_store(spark, folder), _raw(spark, folder).cashflows)


# Drawdowns and the investor register ----------------------------------------

def call_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return drawdowns.call_campaigns(_raw(spark, folder).cashflows)


def closing_equalisation(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return drawdowns.closing_equalisation(raw.commitments, raw.cashflows)


def rolling_call_pace(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return drawdowns.rolling_call_pace(raw.cashflows, raw.funds)


def investor_reach(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return register.investor_reach(_store(spark, folder), raw.commitments, raw.funds, raw.investors)


def investor_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    return register.investor_name_matches(_raw(spark, folder).investors)


# Calendar --------------------------------------------------------------------

def date_dim_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.date_dim_consistency(_raw(spark, folder).date_dim)
