WITH cf AS (SELECT * FROM cashflows QUALIFY row_number() OVER (PARTITION BY CashflowID ORDER BY LoadedAt DESC) = 1), nv AS (SELECT * FROM nav QUALIFY row_number() OVER (PARTITION BY NAVID ORDER BY LoadedAt DESC) = 1), fd AS (SELECT * FROM funds QUALIFY row_number() OVER (PARTITION BY FundID ORDER BY FundID) = 1),
roll AS (
  SELECT n.NAVID,
    COALESCE(SUM(CASE WHEN c.Amount < 0 THEN -c.Amount END), 0) AS p,
    COALESCE(SUM(CASE WHEN c.Amount > 0 THEN c.Amount END), 0) AS d,
    COALESCE(SUM(CASE WHEN c.AmountCHF < 0 THEN -c.AmountCHF END), 0) AS pc,
    COALESCE(SUM(CASE WHEN c.AmountCHF > 0 THEN c.AmountCHF END), 0) AS dc
  FROM nv n LEFT JOIN cf c ON c.FundID = n.FundID AND c.DateKey <= n.ValuationDateKey
  GROUP BY n.NAVID
),
base AS (
  SELECT n.NAVID AS nav_id, n.FundID AS fund_id, n.ValuationDateKey AS valuation_date_key,
    CASE WHEN n.ValuationDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(n.ValuationDateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS valuation_date, n.QuarterEnd AS quarter_end, n.QuarterSequence AS quarter_sequence,
    dd.Year AS calendar_year, dd.Quarter AS quarter_label, dd.QuarterNum AS quarter_number,
    dd.YearQuarter AS year_quarter, dd.YearMonth AS year_month, dd.Month AS month_number, dd.MonthName AS month_name,
    f.FundCode AS fund_code, f.FundName AS fund_name, f.VintageYear AS vintage_year, f.Strategy AS strategy,
    f.SubStrategy AS sub_strategy, f.Geography AS geography, f.SectorFocus AS sector_focus, f.Manager AS manager,
    f.Domicile AS domicile, f.Status AS fund_status, f.BaseCurrency AS base_currency,
    f.ReportingCurrency AS reporting_currency, f.FundSize AS fund_size,
    f.FundSizeCHFAtFinalClose AS fund_size_chf_final_close, CASE WHEN f.FirstCloseDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(f.FirstCloseDateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS first_close_date,
    CASE WHEN f.FinalCloseDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(f.FinalCloseDateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS final_close_date, f.InvestmentPeriodYears AS investment_period_years,
    f.FundLifeYears AS fund_life_years, n.Currency AS currency, n.NAV AS nav_amount,
    n.UnfundedCommitment AS unfunded_commitment,
    CAST(r.p AS DECIMAL(38,2)) AS cumulative_paid_in, CAST(r.d AS DECIMAL(38,2)) AS cumulative_distributions,
    CAST(r.d - r.p AS DECIMAL(38,2)) AS cumulative_net_cashflow, CAST(n.NAV + r.d AS DECIMAL(38,2)) AS total_value,
    CAST(n.NAV + r.d - r.p AS DECIMAL(38,2)) AS value_creation, n.FXRateToCHF AS fx_rate_to_chf, n.NAVCHF AS nav_amount_chf,
    n.UnfundedCommitmentCHF AS unfunded_commitment_chf, CAST(r.pc AS DECIMAL(38,2)) AS cumulative_paid_in_chf,
    CAST(r.dc AS DECIMAL(38,2)) AS cumulative_distributions_chf, CAST(r.dc - r.pc AS DECIMAL(38,2)) AS cumulative_net_cashflow_chf,
    CAST(n.NAVCHF + r.dc AS DECIMAL(38,2)) AS total_value_chf, CAST(n.NAVCHF + r.dc - r.pc AS DECIMAL(38,2)) AS value_creation_chf,
    n.ValuationStatus AS valuation_status
  FROM nv n JOIN roll r ON r.NAVID = n.NAVID LEFT JOIN fd f ON f.FundID = n.FundID
  LEFT JOIN date_dim dd ON dd.DateKey = n.ValuationDateKey
),
mart AS (
  SELECT nav_id, fund_id, valuation_date_key, valuation_date, quarter_end, quarter_sequence, calendar_year,
    quarter_label, quarter_number, year_quarter, year_month, month_number, month_name, fund_code, fund_name,
    vintage_year, strategy, sub_strategy, geography, sector_focus, manager, domicile, fund_status, base_currency,
    reporting_currency, fund_size, fund_size_chf_final_close, first_close_date, final_close_date,
    investment_period_years, fund_life_years, currency, nav_amount, unfunded_commitment, cumulative_paid_in,
    cumulative_distributions, cumulative_net_cashflow, total_value, value_creation, fx_rate_to_chf, nav_amount_chf,
    unfunded_commitment_chf, cumulative_paid_in_chf, cumulative_distributions_chf, cumulative_net_cashflow_chf,
    total_value_chf, value_creation_chf,
    CASE WHEN (fund_size) IS NULL OR (fund_size) = 0 OR (cumulative_paid_in) IS NULL THEN NULL ELSE CAST(sign(cumulative_paid_in) * sign(fund_size) * ((2 * abs(CAST((cumulative_paid_in) * 10000000000 AS HUGEINT)) * 1000000 + abs(CAST((fund_size) * 10000000000 AS HUGEINT))) // (2 * abs(CAST((fund_size) * 10000000000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END AS paid_in_pct_of_fund_size,
    CASE WHEN (fund_size_chf_final_close) IS NULL OR (fund_size_chf_final_close) = 0 OR (cumulative_paid_in_chf) IS NULL THEN NULL ELSE CAST(sign(cumulative_paid_in_chf) * sign(fund_size_chf_final_close) * ((2 * abs(CAST((cumulative_paid_in_chf) * 10000000000 AS HUGEINT)) * 1000000 + abs(CAST((fund_size_chf_final_close) * 10000000000 AS HUGEINT))) // (2 * abs(CAST((fund_size_chf_final_close) * 10000000000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END AS paid_in_pct_of_fund_size_chf,
    CASE WHEN (fund_size) IS NULL OR (fund_size) = 0 OR (nav_amount) IS NULL THEN NULL ELSE CAST(sign(nav_amount) * sign(fund_size) * ((2 * abs(CAST((nav_amount) * 10000000000 AS HUGEINT)) * 1000000 + abs(CAST((fund_size) * 10000000000 AS HUGEINT))) // (2 * abs(CAST((fund_size) * 10000000000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END AS nav_pct_of_fund_size,
    CASE WHEN (fund_size_chf_final_close) IS NULL OR (fund_size_chf_final_close) = 0 OR (nav_amount_chf) IS NULL THEN NULL ELSE CAST(sign(nav_amount_chf) * sign(fund_size_chf_final_close) * ((2 * abs(CAST((nav_amount_chf) * 10000000000 AS HUGEINT)) * 1000000 + abs(CAST((fund_size_chf_final_close) * 10000000000 AS HUGEINT))) // (2 * abs(CAST((fund_size_chf_final_close) * 10000000000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END AS nav_pct_of_fund_size_chf,
    CASE WHEN (fund_size) IS NULL OR (fund_size) = 0 OR (unfunded_commitment) IS NULL THEN NULL ELSE CAST(sign(unfunded_commitment) * sign(fund_size) * ((2 * abs(CAST((unfunded_commitment) * 10000000000 AS HUGEINT)) * 1000000 + abs(CAST((fund_size) * 10000000000 AS HUGEINT))) // (2 * abs(CAST((fund_size) * 10000000000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END AS unfunded_pct_of_fund_size,
    CASE WHEN (fund_size_chf_final_close) IS NULL OR (fund_size_chf_final_close) = 0 OR (unfunded_commitment_chf) IS NULL THEN NULL ELSE CAST(sign(unfunded_commitment_chf) * sign(fund_size_chf_final_close) * ((2 * abs(CAST((unfunded_commitment_chf) * 10000000000 AS HUGEINT)) * 1000000 + abs(CAST((fund_size_chf_final_close) * 10000000000 AS HUGEINT))) // (2 * abs(CAST((fund_size_chf_final_close) * 10000000000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END AS unfunded_pct_of_fund_size_chf,
    CASE WHEN (fund_size) IS NULL OR (fund_size) = 0 OR (total_value) IS NULL THEN NULL ELSE CAST(sign(total_value) * sign(fund_size) * ((2 * abs(CAST((total_value) * 10000000000 AS HUGEINT)) * 1000000 + abs(CAST((fund_size) * 10000000000 AS HUGEINT))) // (2 * abs(CAST((fund_size) * 10000000000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END AS total_value_pct_of_fund_size,
    CASE WHEN (fund_size_chf_final_close) IS NULL OR (fund_size_chf_final_close) = 0 OR (total_value_chf) IS NULL THEN NULL ELSE CAST(sign(total_value_chf) * sign(fund_size_chf_final_close) * ((2 * abs(CAST((total_value_chf) * 10000000000 AS HUGEINT)) * 1000000 + abs(CAST((fund_size_chf_final_close) * 10000000000 AS HUGEINT))) // (2 * abs(CAST((fund_size_chf_final_close) * 10000000000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END AS total_value_pct_of_fund_size_chf,
    CASE WHEN (cumulative_paid_in_chf) IS NULL OR (cumulative_paid_in_chf) = 0 OR (cumulative_distributions_chf) IS NULL THEN NULL ELSE CAST(sign(cumulative_distributions_chf) * sign(cumulative_paid_in_chf) * ((2 * abs(CAST((cumulative_distributions_chf) * 10000000000 AS HUGEINT)) * 1000000 + abs(CAST((cumulative_paid_in_chf) * 10000000000 AS HUGEINT))) // (2 * abs(CAST((cumulative_paid_in_chf) * 10000000000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END AS dpi,
    CASE WHEN (cumulative_paid_in_chf) IS NULL OR (cumulative_paid_in_chf) = 0 OR (nav_amount_chf) IS NULL THEN NULL ELSE CAST(sign(nav_amount_chf) * sign(cumulative_paid_in_chf) * ((2 * abs(CAST((nav_amount_chf) * 10000000000 AS HUGEINT)) * 1000000 + abs(CAST((cumulative_paid_in_chf) * 10000000000 AS HUGEINT))) // (2 * abs(CAST((cumulative_paid_in_chf) * 10000000000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END AS rvpi,
    CASE WHEN (cumulative_paid_in_chf) IS NULL OR (cumulative_paid_in_chf) = 0 OR (total_value_chf) IS NULL THEN NULL ELSE CAST(sign(total_value_chf) * sign(cumulative_paid_in_chf) * ((2 * abs(CAST((total_value_chf) * 10000000000 AS HUGEINT)) * 1000000 + abs(CAST((cumulative_paid_in_chf) * 10000000000 AS HUGEINT))) // (2 * abs(CAST((cumulative_paid_in_chf) * 10000000000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END AS tvpi,
    CASE WHEN cumulative_paid_in_chf > 0 AND total_value_chf >= cumulative_paid_in_chf THEN 1 ELSE 0 END AS break_even_flag,
    valuation_status
  FROM base
)
SELECT * FROM mart
