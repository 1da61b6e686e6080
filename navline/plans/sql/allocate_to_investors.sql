WITH cf AS (SELECT * FROM cashflows QUALIFY row_number() OVER (PARTITION BY CashflowID ORDER BY LoadedAt DESC) = 1), cm AS (SELECT * FROM commitments QUALIFY row_number() OVER (PARTITION BY CommitmentID ORDER BY CommitmentID) = 1),
fl AS (
  SELECT CashflowID, FundID, DateKey, CASE WHEN DateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS cashflow_date, Amount FROM cf
  WHERE FundID IS NOT NULL AND Amount IS NOT NULL AND CASE WHEN DateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) END IS NOT NULL
),
pr AS (
  SELECT fl.CashflowID, cm.CommitmentID, fl.FundID, cm.InvestorID, fl.cashflow_date, cm.CommitmentAmount,
    CAST(fl.Amount * 100 AS HUGEINT) AS a, CAST(cm.CommitmentAmount * 100 AS HUGEINT) AS w
  FROM fl JOIN cm ON cm.FundID = fl.FundID AND cm.CommitmentDateKey <= fl.DateKey
),
t AS (SELECT *, SUM(w) OVER (PARTITION BY CashflowID) AS tot FROM pr),
p AS (
  SELECT *, CASE WHEN tot > 0 THEN sign(a) * ((2 * abs(a) * w + tot) // (2 * tot)) END AS part,
    CASE WHEN tot > 0 THEN (2 * w * 10000000000 + tot) // (2 * tot) END AS share_units,
    row_number() OVER (PARTITION BY CashflowID ORDER BY CommitmentAmount DESC, CommitmentID ASC) AS rn
  FROM t
),
q AS (SELECT *, a - SUM(part) OVER (PARTITION BY CashflowID) AS left_over FROM p)
SELECT CashflowID AS cashflow_id, CommitmentID AS commitment_id, FundID AS fund_id, InvestorID AS investor_id, cashflow_date,
  CAST(CAST(share_units AS DECIMAL(38,0)) * CAST(0.0000000001 AS DECIMAL(38,10)) AS DECIMAL(38,10)) AS share,
  CAST(CAST(part + CASE WHEN rn = 1 THEN left_over ELSE 0 END AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(38,2)) AS DECIMAL(38,2)) AS allocated_amount
FROM q
