WITH nv AS (SELECT * FROM nav QUALIFY row_number() OVER (PARTITION BY NAVID ORDER BY LoadedAt DESC) = 1), asn AS (SELECT * FROM asset_snapshots QUALIFY row_number() OVER (PARTITION BY AssetSnapshotID ORDER BY AssetSnapshotID) = 1),
fv AS (SELECT FundID, ValuationDateKey, COUNT(*) AS n, SUM(FairValue) AS s FROM asn GROUP BY 1, 2)
SELECT n.NAVID AS nav_id, n.FundID AS fund_id, n.ValuationDateKey AS valuation_date_key, n.NAV AS nav_amount,
  CAST(COALESCE(fv.n, 0) AS BIGINT) AS asset_count, CAST(COALESCE(fv.s, 0) AS DECIMAL(38,2)) AS asset_fair_value,
  CAST(n.NAV - COALESCE(fv.s, 0) AS DECIMAL(38,2)) AS gap, CASE WHEN (n.NAV) IS NULL OR (n.NAV) = 0 OR (CAST(COALESCE(fv.s, 0) AS DECIMAL(38,2))) IS NULL THEN NULL ELSE CAST(sign(CAST(COALESCE(fv.s, 0) AS DECIMAL(38,2))) * sign(n.NAV) * ((2 * abs(CAST((CAST(COALESCE(fv.s, 0) AS DECIMAL(38,2))) * 10000000000 AS HUGEINT)) * 1000000 + abs(CAST((n.NAV) * 10000000000 AS HUGEINT))) // (2 * abs(CAST((n.NAV) * 10000000000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END AS coverage
FROM nv n LEFT JOIN fv ON fv.FundID = n.FundID AND fv.ValuationDateKey = n.ValuationDateKey
