WITH fd AS (SELECT * FROM funds QUALIFY row_number() OVER (PARTITION BY FundID ORDER BY FundID) = 1)
SELECT FundID AS fund_id, FundCode AS fund_code, FundName AS fund_name, VintageYear AS vintage_year,
  Strategy AS strategy, SubStrategy AS sub_strategy, Geography AS geography, SectorFocus AS sector_focus,
  BaseCurrency AS base_currency, ReportingCurrency AS reporting_currency, FundSize AS fund_size,
  CASE WHEN FundSizeFXDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(FundSizeFXDateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS fund_size_fx_date, FundSizeFXRateToCHF AS fund_size_fx_rate_to_chf,
  FundSizeCHFAtFinalClose AS fund_size_chf_final_close, CASE WHEN FirstCloseDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(FirstCloseDateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS first_close_date,
  CASE WHEN FinalCloseDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(FinalCloseDateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS final_close_date, InvestmentPeriodYears AS investment_period_years,
  FundLifeYears AS fund_life_years, MgmtFeeRateIP AS mgmt_fee_rate_ip, MgmtFeeRatePostIP AS mgmt_fee_rate_post_ip,
  CarryRate AS carry_rate, PreferredReturnRate AS preferred_return_rate, CommitmentStyle AS commitment_style,
  Manager AS manager, Domicile AS domicile, Status AS fund_status, ESGArticle AS esg_article
FROM fd
