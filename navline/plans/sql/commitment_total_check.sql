WITH fd AS (SELECT * FROM funds QUALIFY row_number() OVER (PARTITION BY FundID ORDER BY FundID) = 1), cm AS (SELECT * FROM commitments QUALIFY row_number() OVER (PARTITION BY CommitmentID ORDER BY CommitmentID) = 1),
s AS (SELECT FundID, COUNT(*) AS n, SUM(CommitmentAmount) AS a, SUM(CommitmentPctOfFund) AS p FROM cm GROUP BY 1)
SELECT f.FundID AS fund_id, f.FundSize AS fund_size, CAST(COALESCE(s.n, 0) AS BIGINT) AS commitment_count,
  CAST(COALESCE(s.a, 0) AS DECIMAL(38,2)) AS committed, CAST(f.FundSize - COALESCE(s.a, 0) AS DECIMAL(38,2)) AS difference,
  CAST(COALESCE(s.p, 0) AS DECIMAL(38,10)) AS pct_total
FROM fd f LEFT JOIN s ON s.FundID = f.FundID
