WITH rep AS (
  SELECT AssetID, FundID, CASE WHEN ValuationDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(ValuationDateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS day FROM asset_snapshots WHERE CASE WHEN ValuationDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(ValuationDateKey AS VARCHAR), '%Y%m%d') AS DATE) END IS NOT NULL
),
span AS (SELECT AssetID, MIN(day) AS f, MAX(day) AS l, MIN(FundID) AS fund_id FROM rep GROUP BY 1),
months AS (
  SELECT s.AssetID, s.fund_id, s.f, s.l, CAST(last_day(CAST(m.generate_series AS DATE)) AS DATE) AS q
  FROM span s, generate_series(date_trunc('month', s.f), date_trunc('month', s.l), INTERVAL 1 MONTH) AS m
)
SELECT AssetID AS asset_id, fund_id, q AS missing_valuation_date FROM months
WHERE month(q) IN (3, 6, 9, 12) AND q > f AND q < l
  AND NOT EXISTS (SELECT 1 FROM rep r WHERE r.AssetID = months.AssetID AND r.day = months.q)
