WITH cm AS (SELECT * FROM commitments QUALIFY row_number() OVER (PARTITION BY CommitmentID ORDER BY CommitmentID) = 1),
pi AS (SELECT FundID, InvestorID, SUM(CommitmentAmount) AS t FROM cm GROUP BY 1, 2),
rk AS (SELECT *, row_number() OVER (PARTITION BY FundID ORDER BY t DESC) AS pos FROM pi),
g AS (
  SELECT FundID AS fund_id, CAST(COUNT(DISTINCT InvestorID) AS BIGINT) AS investor_count,
    CAST(COALESCE(SUM(t), 0) AS DECIMAL(38,2)) AS total_committed, MAX(t) AS top1,
    SUM(CASE WHEN pos <= 3 THEN t END) AS top3, SUM(t * t) AS sq
  FROM rk GROUP BY 1
)
SELECT fund_id, investor_count, total_committed, CASE WHEN (total_committed) IS NULL OR (total_committed) = 0 OR (top1) IS NULL THEN NULL ELSE CAST(sign(top1) * sign(total_committed) * ((2 * abs(CAST((top1) * 10000000000 AS HUGEINT)) * 1000000 + abs(CAST((total_committed) * 10000000000 AS HUGEINT))) // (2 * abs(CAST((total_committed) * 10000000000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END AS top1_share,
  CASE WHEN (total_committed) IS NULL OR (total_committed) = 0 OR (top3) IS NULL THEN NULL ELSE CAST(sign(top3) * sign(total_committed) * ((2 * abs(CAST((top3) * 10000000000 AS HUGEINT)) * 1000000 + abs(CAST((total_committed) * 10000000000 AS HUGEINT))) // (2 * abs(CAST((total_committed) * 10000000000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END AS top3_share, CASE WHEN (total_committed * total_committed) IS NULL OR (total_committed * total_committed) = 0 OR (sq) IS NULL THEN NULL ELSE CAST(sign(sq) * sign(total_committed * total_committed) * ((2 * abs(CAST((sq) * 10000000000 AS HUGEINT)) * 1000000 + abs(CAST((total_committed * total_committed) * 10000000000 AS HUGEINT))) // (2 * abs(CAST((total_committed * total_committed) * 10000000000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END AS hhi
FROM g
