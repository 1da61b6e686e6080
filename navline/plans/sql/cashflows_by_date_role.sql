WITH cf AS (SELECT * FROM cashflows QUALIFY row_number() OVER (PARTITION BY CashflowID ORDER BY LoadedAt DESC) = 1),
roles AS (
  SELECT 'transaction' AS role, FundID, DateKey AS k, Amount, AmountCHF FROM cf
  UNION ALL SELECT 'notice', FundID, NoticeDateKey, Amount, AmountCHF FROM cf
  UNION ALL SELECT 'due', FundID, DueDateKey, Amount, AmountCHF FROM cf
)
SELECT r.role, r.FundID AS fund_id, d.YearQuarter AS year_quarter, CAST(COUNT(*) AS BIGINT) AS flow_count,
  CAST(COALESCE(SUM(CASE WHEN Amount < 0 THEN -Amount END), 0) AS DECIMAL(38,2)) AS paid_in,
  CAST(COALESCE(SUM(CASE WHEN Amount > 0 THEN Amount END), 0) AS DECIMAL(38,2)) AS distributions,
  CAST(COALESCE(SUM(CASE WHEN AmountCHF < 0 THEN -AmountCHF END), 0) AS DECIMAL(38,2)) AS paid_in_chf,
  CAST(COALESCE(SUM(CASE WHEN AmountCHF > 0 THEN AmountCHF END), 0) AS DECIMAL(38,2)) AS distributions_chf
FROM roles r LEFT JOIN date_dim d ON d.DateKey = r.k
GROUP BY 1, 2, 3
