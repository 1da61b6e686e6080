WITH cf AS (SELECT * FROM cashflows QUALIFY row_number() OVER (PARTITION BY CashflowID ORDER BY LoadedAt DESC) = 1), ic AS (SELECT * FROM investor_cashflows QUALIFY row_number() OVER (PARTITION BY InvestorCashflowID ORDER BY InvestorCashflowID) = 1),
a AS (SELECT CashflowID, COUNT(*) AS n, SUM(Amount) AS s FROM ic GROUP BY 1)
SELECT c.CashflowID AS cashflow_id, c.FundID AS fund_id, c.Amount AS amount,
  CAST(COALESCE(a.n, 0) AS BIGINT) AS allocation_count, CAST(COALESCE(a.s, 0) AS DECIMAL(38,2)) AS allocated,
  CAST(c.Amount - COALESCE(a.s, 0) AS DECIMAL(38,2)) AS gap
FROM cf c LEFT JOIN a ON a.CashflowID = c.CashflowID WHERE c.FundID IS NOT NULL
