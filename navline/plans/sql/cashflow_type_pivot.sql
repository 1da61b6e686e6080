WITH cf AS (SELECT * FROM cashflows QUALIFY row_number() OVER (PARTITION BY CashflowID ORDER BY LoadedAt DESC) = 1)
SELECT FundID AS fund_id, CAST(year(CASE WHEN DateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) END) AS INTEGER) AS year,
  CAST(COALESCE(SUM(CASE WHEN Type = 'CALL' THEN AmountCHF END), 0) AS DECIMAL(38,2)) AS call_chf,
  CAST(COALESCE(SUM(CASE WHEN Type = 'FEE' THEN AmountCHF END), 0) AS DECIMAL(38,2)) AS fee_chf,
  CAST(COALESCE(SUM(CASE WHEN Type = 'EXPENSE' THEN AmountCHF END), 0) AS DECIMAL(38,2)) AS expense_chf,
  CAST(COALESCE(SUM(CASE WHEN Type = 'DISTRIBUTION' THEN AmountCHF END), 0) AS DECIMAL(38,2)) AS distribution_chf,
  CAST(COALESCE(SUM(CASE WHEN Type IS NULL OR Type NOT IN ('CALL', 'FEE', 'EXPENSE', 'DISTRIBUTION') THEN AmountCHF END), 0) AS DECIMAL(38,2)) AS other_chf
FROM cf WHERE FundID IS NOT NULL GROUP BY 1, 2
