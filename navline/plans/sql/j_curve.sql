WITH cf AS (SELECT * FROM cashflows QUALIFY row_number() OVER (PARTITION BY CashflowID ORDER BY LoadedAt DESC) = 1), fd AS (SELECT * FROM funds QUALIFY row_number() OVER (PARTITION BY FundID ORDER BY FundID) = 1),
daily AS (
  SELECT FundID AS fund_id, CASE WHEN DateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS cashflow_date, CAST(SUM(Amount) AS DECIMAL(38,2)) AS net_cashflow_amount
  FROM cf GROUP BY 1, 2
),
curve AS (
  SELECT d.*, CAST(SUM(net_cashflow_amount) OVER (PARTITION BY fund_id ORDER BY cashflow_date ASC NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_net_cashflow
  FROM daily d
)
SELECT c.fund_id, f.FundName AS fund_name, f.VintageYear AS vintage_year, c.cashflow_date, c.net_cashflow_amount,
  c.cumulative_net_cashflow
FROM curve c LEFT JOIN fd f ON f.FundID = c.fund_id
