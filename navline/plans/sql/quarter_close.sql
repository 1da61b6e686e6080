WITH n AS (SELECT * FROM nav QUALIFY row_number() OVER (PARTITION BY NAVID ORDER BY LoadedAt DESC) = 1),
c AS (SELECT * FROM cashflows QUALIFY row_number() OVER (PARTITION BY CashflowID ORDER BY LoadedAt DESC) = 1),
value AS (SELECT FundID, NAVID, NAVCHF FROM n WHERE ValuationDateKey = 20251231
  QUALIFY row_number() OVER (PARTITION BY FundID ORDER BY NAVID DESC) = 1),
facts AS (SELECT f.FundID, v.NAVID, v.NAVCHF,
    (SELECT count(DISTINCT a.AssetID) FROM assets a WHERE a.FundID = f.FundID AND a.EntryDateKey <= 20251231
      AND (a.ExitDateKey IS NULL OR a.ExitDateKey > 20251231)
      AND NOT EXISTS (SELECT 1 FROM asset_snapshots s WHERE s.AssetID = a.AssetID AND s.ValuationDateKey = 20251231)) AS missing,
    (SELECT count(*) FROM c WHERE c.FundID = f.FundID AND (c.AmountCHF IS NULL OR c.DateKey IS NULL
      OR c.DateKey NOT BETWEEN 10000101 AND 99991231 OR try_strptime(CAST(c.DateKey AS VARCHAR), '%Y%m%d') IS NULL)) AS incomplete,
    (SELECT coalesce(sum(-c.AmountCHF), 0) FROM c WHERE c.FundID = f.FundID AND c.AmountCHF < 0 AND c.DateKey <= 20251231) AS paid,
    (SELECT coalesce(sum(c.AmountCHF), 0) FROM c WHERE c.FundID = f.FundID AND c.AmountCHF > 0 AND c.DateKey <= 20251231) AS received
  FROM (SELECT DISTINCT FundID FROM funds) f LEFT JOIN value v ON v.FundID = f.FundID),
checked AS (SELECT *, NAVID IS NOT NULL AND missing = 0 AND incomplete = 0 AS ok,
    CAST((NAVCHF + received) * 100 AS HUGEINT) AS worth, CAST(paid * 100 AS HUGEINT) AS cost FROM facts)
SELECT FundID AS fund_id, NAVID AS nav_id, missing AS missing_asset_values, incomplete AS incomplete_cashflows, ok AS published,
  CASE WHEN ok THEN NAVCHF END AS nav_chf, CASE WHEN ok THEN CAST(paid AS DECIMAL(38,2)) END AS paid_in_chf,
  CASE WHEN ok THEN CAST(received AS DECIMAL(38,2)) END AS distributions_chf,
  CASE WHEN ok AND cost > 0 THEN CAST(sign(worth) * ((2 * abs(worth) * 1000000 + cost) // (2 * cost)) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END AS tvpi
FROM checked
