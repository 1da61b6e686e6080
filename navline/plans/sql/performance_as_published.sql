WITH moments AS (SELECT NAVID, MIN(LoadedAt) AS published_at FROM nav GROUP BY ALL),
asked AS (SELECT NAVID, published_at AS t, 'p' AS k FROM moments UNION ALL SELECT NAVID, TIMESTAMP '9999-01-01', 'c' FROM moments),
times AS (SELECT DISTINCT t FROM asked),
snaps AS (
  SELECT a.NAVID, a.t, a.k, n.FundID, n.ValuationDateKey, n.NAVCHF FROM asked a JOIN nav n ON n.NAVID = a.NAVID AND n.LoadedAt <= a.t
  QUALIFY row_number() OVER (PARTITION BY a.NAVID, a.k ORDER BY n.LoadedAt DESC) = 1
),
known AS (
  SELECT t.t, c.FundID, c.DateKey, c.AmountCHF AS a FROM times t JOIN cashflows c ON c.LoadedAt <= t.t
  QUALIFY row_number() OVER (PARTITION BY t.t, c.CashflowID ORDER BY c.LoadedAt DESC) = 1
),
sums AS (
  SELECT s.NAVID, s.k, s.FundID, s.ValuationDateKey, s.NAVCHF AS n,
    CAST(COALESCE(SUM(CASE WHEN a < 0 THEN -a END), 0) AS DECIMAL(38,2)) AS p,
    CAST(COALESCE(SUM(CASE WHEN a > 0 THEN a END), 0) AS DECIMAL(38,2)) AS d
  FROM snaps s LEFT JOIN known c ON c.t = s.t AND c.FundID = s.FundID AND c.DateKey <= s.ValuationDateKey
  GROUP BY ALL
)
SELECT c.NAVID AS nav_id, c.FundID AS fund_id, c.ValuationDateKey AS valuation_date_key, m.published_at,
  p.n AS published_nav_chf, p.p AS published_paid_in_chf, p.d AS published_distributions_chf, CAST(ROUND(CAST(p.n + p.d AS DOUBLE) / NULLIF(p.p, 0), 6) AS DECIMAL(38,6)) AS published_tvpi,
  c.n AS current_nav_chf, c.p AS current_paid_in_chf, c.d AS current_distributions_chf, CAST(ROUND(CAST(c.n + c.d AS DOUBLE) / NULLIF(c.p, 0), 6) AS DECIMAL(38,6)) AS current_tvpi,
  CAST(ROUND(CAST(c.n + c.d AS DOUBLE) / NULLIF(c.p, 0), 6) AS DECIMAL(38,6)) - CAST(ROUND(CAST(p.n + p.d AS DOUBLE) / NULLIF(p.p, 0), 6) AS DECIMAL(38,6)) AS tvpi_change
FROM sums c JOIN sums p ON p.NAVID = c.NAVID AND p.k = 'p' JOIN moments m ON m.NAVID = c.NAVID WHERE c.k = 'c'
