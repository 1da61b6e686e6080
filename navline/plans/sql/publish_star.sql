SELECT 'dim_fund' AS table_name, count(DISTINCT FundID) AS row_count FROM funds
UNION ALL SELECT 'dim_date', count(*) FROM date_dim
UNION ALL SELECT 'dim_investor', count(DISTINCT InvestorID) FROM investors
UNION ALL SELECT 'fact_cashflows', count(DISTINCT CashflowID) FROM cashflows
UNION ALL SELECT 'fact_nav', count(DISTINCT NAVID) FROM nav
UNION ALL SELECT 'fact_commitments', count(DISTINCT CommitmentID) FROM commitments
