WITH cf AS (
  SELECT FundID, AmountCHF AS a, year(d) * 4 + quarter(d) - 1 AS q FROM (
    SELECT *, CASE WHEN DateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS d
    FROM (SELECT * FROM cashflows QUALIFY row_number() OVER (PARTITION BY CashflowID ORDER BY LoadedAt DESC) = 1)
  )
),
flows AS (SELECT FundID, q, SUM(CASE WHEN a < 0 THEN -a ELSE 0 END) AS calls, SUM(CASE WHEN a > 0 THEN a ELSE 0 END) AS dists FROM cf GROUP BY ALL),
fd AS (
  SELECT FundID, Strategy, FundSizeCHFAtFinalClose AS size, year(d) * 4 + quarter(d) - 1 AS q0 FROM (
    SELECT *, CASE WHEN FirstCloseDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(FirstCloseDateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS d
    FROM (SELECT * FROM funds QUALIFY row_number() OVER (PARTITION BY FundID ORDER BY FundID) = 1)
  ) WHERE d IS NOT NULL
),
ahead AS (
  SELECT fd.*, y.range AS y, y.range * 4 + 4 + k.range AS q FROM fd, range(2012, 2025) y, range(4) k WHERE q0 <= y.range * 4 + 3
),
judged AS (
  SELECT a.FundID, a.Strategy, a.y, a.q, a.size, SUM(p.size) AS peer_size, COALESCE(SUM(m.calls), 0) AS calls, COALESCE(SUM(m.dists), 0) AS dists
  FROM ahead a JOIN fd p ON p.Strategy = a.Strategy AND p.q0 + a.q - a.q0 <= a.y * 4 + 3
  LEFT JOIN flows m ON m.FundID = p.FundID AND m.q = p.q0 + a.q - a.q0
  GROUP BY ALL HAVING SUM(p.size) <> 0
)
SELECT Strategy AS strategy, CAST(y AS INT) AS origin_year, COUNT(*) AS fund_quarters,
  SUM(CAST(size AS DOUBLE) * CAST(j.calls AS DOUBLE) / CAST(peer_size AS DOUBLE)) AS expected_calls_chf,
  CAST(COALESCE(SUM(f.calls), 0) AS DECIMAL(38,2)) AS actual_calls_chf,
  SUM(CAST(size AS DOUBLE) * CAST(j.dists AS DOUBLE) / CAST(peer_size AS DOUBLE)) AS expected_distributions_chf,
  CAST(COALESCE(SUM(f.dists), 0) AS DECIMAL(38,2)) AS actual_distributions_chf
FROM judged j LEFT JOIN flows f USING (FundID, q) GROUP BY ALL
