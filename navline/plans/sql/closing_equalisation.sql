WITH cf AS (SELECT * FROM cashflows QUALIFY row_number() OVER (PARTITION BY CashflowID ORDER BY LoadedAt DESC) = 1),
c AS (SELECT DISTINCT CommitmentID, FundID, InvestorID, CommitmentDateKey, CommitmentPctOfFund AS pct FROM commitments),
m AS (SELECT CommitmentID, c.FundID, InvestorID, pct, count(*) AS n, coalesce(sum(-Amount) FILTER (Amount < 0), 0) AS p, coalesce(sum(Amount) FILTER (Amount > 0), 0) AS d
  FROM c JOIN cf ON cf.FundID = c.FundID AND cf.DateKey < c.CommitmentDateKey AND Amount IS NOT NULL AND DateKey BETWEEN 10000101 AND 99991231
    AND try_strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') IS NOT NULL GROUP BY CommitmentID, c.FundID, InvestorID, pct),
r AS (SELECT *, CAST(CAST((2 * CAST(p * 100 AS HUGEINT) * CAST(pct * 10000000000 AS HUGEINT) + 10000000000) // 20000000000 AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(38,2)) AS DECIMAL(38,2)) AS paid, CAST(CAST((2 * CAST(d * 100 AS HUGEINT) * CAST(pct * 10000000000 AS HUGEINT) + 10000000000) // 20000000000 AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(38,2)) AS DECIMAL(38,2)) AS got FROM m)
SELECT CommitmentID AS commitment_id, FundID AS fund_id, InvestorID AS investor_id, n AS missed_flows, paid AS missed_paid_in, got AS missed_distributions, CAST(paid - got AS DECIMAL(38,2)) AS amount_due FROM r
