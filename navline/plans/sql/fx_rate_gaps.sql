WITH cf AS (SELECT * FROM cashflows QUALIFY row_number() OVER (PARTITION BY CashflowID ORDER BY LoadedAt DESC) = 1),
pub AS (SELECT FromCurrency AS currency, CASE WHEN DateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS day FROM fx_rates),
span AS (SELECT currency, MIN(day) AS f, MAX(day) AS l FROM pub WHERE day IS NOT NULL GROUP BY 1),
cand AS (
  SELECT s.currency, CAST(d.generate_series AS DATE) AS missing_date
  FROM span s, generate_series(s.f + INTERVAL 1 DAY, s.l - INTERVAL 1 DAY, INTERVAL 1 DAY) AS d
),
miss AS (SELECT * FROM cand WHERE NOT EXISTS (SELECT 1 FROM pub p WHERE p.currency = cand.currency AND p.day = cand.missing_date)),
fl AS (SELECT upper(trim(Currency)) AS currency, DateKey, COUNT(*) AS n FROM cf GROUP BY 1, 2)
SELECT m.currency, m.missing_date, CAST(COALESCE(fl.n, 0) AS BIGINT) AS affected_flows
FROM miss m LEFT JOIN fl ON fl.currency = m.currency AND fl.DateKey = CAST(strftime(m.missing_date, '%Y%m%d') AS INTEGER)
