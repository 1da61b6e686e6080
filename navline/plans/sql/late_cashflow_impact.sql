WITH cf AS (SELECT * FROM cashflows QUALIFY row_number() OVER (PARTITION BY CashflowID ORDER BY LoadedAt DESC) = 1), nv AS (SELECT * FROM nav QUALIFY row_number() OVER (PARTITION BY NAVID ORDER BY LoadedAt DESC) = 1)
SELECT n.NAVID AS nav_id, n.FundID AS fund_id, n.ValuationDateKey AS valuation_date_key,
  CAST(COUNT(*) AS BIGINT) AS late_flow_count,
  CAST(COALESCE(SUM(CASE WHEN c.AmountCHF < 0 THEN -c.AmountCHF END), 0) AS DECIMAL(38,2)) AS late_paid_in_chf,
  CAST(COALESCE(SUM(CASE WHEN c.AmountCHF > 0 THEN c.AmountCHF END), 0) AS DECIMAL(38,2)) AS late_distributions_chf
FROM nv n JOIN cf c ON c.FundID = n.FundID AND c.DateKey <= n.ValuationDateKey AND c.LoadedAt > n.LoadedAt
GROUP BY 1, 2, 3
