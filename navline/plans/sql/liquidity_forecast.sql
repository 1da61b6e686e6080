WITH cf AS (SELECT * FROM cashflows QUALIFY row_number() OVER (PARTITION BY CashflowID ORDER BY LoadedAt DESC) = 1),
fd AS (SELECT * FROM funds QUALIFY row_number() OVER (PARTITION BY FundID ORDER BY FundID) = 1),
dated AS (
  SELECT FundID, Strategy, FundSizeCHFAtFinalClose AS size, year(d) * 4 + quarter(d) - 1 AS q0
  FROM (SELECT *, CASE WHEN FirstCloseDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(FirstCloseDateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS d FROM fd) WHERE d IS NOT NULL
),
flows AS (SELECT FundID, AmountCHF AS a, year(d) * 4 + quarter(d) - 1 AS q FROM (SELECT *, CASE WHEN DateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS d FROM cf)),
ahead AS (SELECT f.*, q.range AS q, q.range - f.q0 AS age FROM dated f, range(2026 * 4, 2029 * 4) q),
cells AS (SELECT DISTINCT Strategy, age FROM ahead WHERE age >= 0),
peers AS (SELECT c.Strategy, c.age, p.FundID, p.size, p.q0 FROM cells c JOIN dated p ON p.Strategy = c.Strategy AND 2025 * 4 + 3 - p.q0 >= c.age),
sizes AS (SELECT Strategy, age, COUNT(*) AS n, SUM(size) AS size FROM peers GROUP BY ALL),
moved AS (
  SELECT p.Strategy, p.age, SUM(CASE WHEN a < 0 THEN -a END) AS calls, SUM(CASE WHEN a > 0 THEN a END) AS dists
  FROM peers p JOIN flows c ON c.FundID = p.FundID AND c.q = p.q0 + p.age GROUP BY ALL
)
SELECT a.FundID AS fund_id, (a.q // 4) || ' Q' || (a.q % 4 + 1) AS year_quarter, CAST(a.age AS INT) AS age, COALESCE(s.n, 0) AS peer_count,
  CAST(a.size AS DOUBLE) * CAST(COALESCE(m.calls, 0) AS DOUBLE) / CAST(NULLIF(s.size, 0) AS DOUBLE) AS expected_calls_chf,
  CAST(a.size AS DOUBLE) * CAST(COALESCE(m.dists, 0) AS DOUBLE) / CAST(NULLIF(s.size, 0) AS DOUBLE) AS expected_distributions_chf
FROM ahead a LEFT JOIN sizes s ON s.Strategy = a.Strategy AND s.age = a.age
LEFT JOIN moved m ON m.Strategy = a.Strategy AND m.age = a.age
