WITH cm AS (SELECT * FROM commitments QUALIFY row_number() OVER (PARTITION BY CommitmentID ORDER BY CommitmentID) = 1), fd AS (SELECT * FROM funds QUALIFY row_number() OVER (PARTITION BY FundID ORDER BY FundID) = 1),
g AS (
  SELECT FundID, ClosingRound, CASE WHEN MIN(CommitmentDateKey) BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(MIN(CommitmentDateKey) AS VARCHAR), '%Y%m%d') AS DATE) END AS round_date, SUM(CommitmentAmount) AS raised
  FROM cm GROUP BY 1, 2
),
c AS (
  SELECT a.FundID, a.ClosingRound, a.round_date, a.raised,
    (SELECT SUM(b.raised) FROM g b WHERE b.FundID = a.FundID AND b.round_date <= a.round_date) AS cum
  FROM g a
)
SELECT c.FundID AS fund_id, c.ClosingRound AS closing_round, c.round_date, CAST(c.raised AS DECIMAL(38,2)) AS raised,
  CAST(c.cum AS DECIMAL(38,2)) AS cumulative_raised, CASE WHEN (f.FundSize) IS NULL OR (f.FundSize) = 0 OR (c.cum) IS NULL THEN NULL ELSE CAST(sign(c.cum) * sign(f.FundSize) * ((2 * abs(CAST((c.cum) * 10000000000 AS HUGEINT)) * 1000000 + abs(CAST((f.FundSize) * 10000000000 AS HUGEINT))) // (2 * abs(CAST((f.FundSize) * 10000000000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END AS cumulative_pct_of_fund_size
FROM c LEFT JOIN fd f ON f.FundID = c.FundID
