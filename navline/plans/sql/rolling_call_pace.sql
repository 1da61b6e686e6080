WITH cf AS (SELECT * FROM cashflows QUALIFY row_number() OVER (PARTITION BY CashflowID ORDER BY LoadedAt DESC) = 1),
calls AS (SELECT FundID, -AmountCHF AS paid, CASE WHEN DateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS d
  FROM cf WHERE FundID IS NOT NULL AND AmountCHF < 0),
days AS (SELECT FundID, d, CAST(sum(paid) AS DECIMAL(38,2)) AS called FROM calls WHERE d IS NOT NULL GROUP BY FundID, d),
paced AS (SELECT a.FundID, a.d, a.called, CAST(sum(b.called) AS DECIMAL(38,2)) AS recent FROM days a JOIN days b ON b.FundID = a.FundID AND b.d BETWEEN a.d - 364 AND a.d GROUP BY a.FundID, a.d, a.called),
sizes AS (SELECT DISTINCT FundID, FundSizeCHFAtFinalClose AS size FROM funds)
SELECT p.FundID AS fund_id, d AS call_date, called AS called_chf, recent AS called_365d_chf, max(recent) OVER (PARTITION BY p.FundID) AS peak_365d_chf,
  CASE WHEN size <> 0 THEN CAST((2 * CAST(recent * 100 AS HUGEINT) * 1000000 + CAST(size * 100 AS HUGEINT)) // (2 * CAST(size * 100 AS HUGEINT)) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END AS share_of_fund_size
FROM paced p LEFT JOIN sizes s ON s.FundID = p.FundID
