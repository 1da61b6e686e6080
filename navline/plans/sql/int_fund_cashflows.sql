WITH cf AS (SELECT * FROM cashflows QUALIFY row_number() OVER (PARTITION BY CashflowID ORDER BY LoadedAt DESC) = 1), fd AS (SELECT * FROM funds QUALIFY row_number() OVER (PARTITION BY FundID ORDER BY FundID) = 1)
SELECT c.CashflowID AS cashflow_id, c.FundID AS fund_id, f.FundName AS fund_name, f.VintageYear AS vintage_year,
  CASE WHEN c.DateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(c.DateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS cashflow_date, c.Type AS cashflow_type, c.Amount AS signed_amount
FROM cf c LEFT JOIN fd f ON f.FundID = c.FundID
