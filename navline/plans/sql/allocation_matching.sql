WITH f AS (SELECT CashflowID, Amount FROM cashflows QUALIFY row_number() OVER (PARTITION BY CashflowID ORDER BY LoadedAt DESC) = 1),
a AS (SELECT DISTINCT InvestorCashflowID, CashflowID, InvestorID, Amount, CommitmentSharePct FROM investor_cashflows),
j AS (SELECT coalesce(a.CashflowID, f.CashflowID) AS id, a.InvestorCashflowID AS allocation, a.InvestorID AS investor, a.Amount AS allocated,
    CASE WHEN f.CashflowID IS NULL THEN 'no cashflow' WHEN a.CashflowID IS NULL THEN 'not allocated' ELSE 'matched' END AS status,
    CAST(f.Amount * 100 AS HUGEINT) * CAST(a.CommitmentSharePct * 10000000000 AS HUGEINT) AS exact
  FROM a FULL JOIN f ON f.CashflowID = a.CashflowID),
e AS (SELECT *, CAST(sign(exact) * ((2 * abs(exact) + 10000000000) // 20000000000) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(38,2)) AS expected FROM j)
SELECT id AS cashflow_id, allocation AS investor_cashflow_id, investor AS investor_id, status, allocated AS allocated_amount,
  CAST(expected AS DECIMAL(38,2)) AS expected_amount, CAST(allocated - expected AS DECIMAL(38,2)) AS difference FROM e
