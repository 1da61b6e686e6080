WITH cm AS (SELECT * FROM commitments QUALIFY row_number() OVER (PARTITION BY CommitmentID ORDER BY CommitmentID) = 1),
iv AS (SELECT * FROM investors QUALIFY row_number() OVER (PARTITION BY InvestorID ORDER BY InvestorID) = 1),
r AS (
  SELECT cm.*, SUM(CommitmentAmount) OVER (PARTITION BY FundID) AS tot,
    CAST(rank() OVER (PARTITION BY FundID ORDER BY CommitmentAmount DESC) AS INTEGER) AS investor_rank
  FROM cm
)
SELECT r.CommitmentID AS commitment_id, r.FundID AS fund_id, r.InvestorID AS investor_id, iv.InvestorName AS investor_name,
  r.CommitmentAmount AS commitment_amount, r.CommitmentAmountCHF AS commitment_amount_chf,
  CASE WHEN (r.tot) IS NULL OR (r.tot) = 0 OR (r.CommitmentAmount) IS NULL THEN NULL ELSE CAST(sign(r.CommitmentAmount) * sign(r.tot) * ((2 * abs(CAST((r.CommitmentAmount) * 10000000000 AS HUGEINT)) * 1000000 + abs(CAST((r.tot) * 10000000000 AS HUGEINT))) // (2 * abs(CAST((r.tot) * 10000000000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END AS share_of_fund, r.investor_rank
FROM r LEFT JOIN iv ON iv.InvestorID = r.InvestorID
