WITH day AS (SELECT *, CASE WHEN ValuationDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(ValuationDateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS d FROM asset_snapshots),
a AS (SELECT DISTINCT AssetID, FundID, CASE WHEN ExitDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(ExitDateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS x FROM assets),
mark AS (SELECT a.AssetID, s.d, s.FairValue, s.CumulativeProceeds FROM a JOIN day s ON s.AssetID = a.AssetID AND s.d <= a.x - 90
  QUALIFY row_number() OVER (PARTITION BY a.AssetID ORDER BY s.d DESC, s.AssetSnapshotID DESC) = 1),
final AS (SELECT a.AssetID, s.CumulativeProceeds FROM a JOIN day s ON s.AssetID = a.AssetID AND s.d >= a.x
  QUALIFY row_number() OVER (PARTITION BY a.AssetID ORDER BY s.d DESC, s.AssetSnapshotID DESC) = 1),
sums AS (SELECT a.AssetID, a.FundID, a.x, m.d, m.FairValue AS fv, f.CumulativeProceeds - m.CumulativeProceeds AS p
  FROM a LEFT JOIN mark m USING (AssetID) LEFT JOIN final f USING (AssetID) WHERE a.x IS NOT NULL)
SELECT AssetID AS asset_id, FundID AS fund_id, x AS exit_date, d AS mark_date, fv AS mark_fair_value, CAST(p AS DECIMAL(38,2)) AS exit_proceeds,
  CASE WHEN fv <> 0 AND p IS NOT NULL THEN CAST(sign(p - fv) * sign(fv) * ((2 * abs(CAST((p - fv) * 100 AS HUGEINT)) * 1000000 + abs(CAST(fv * 100 AS HUGEINT))) // (2 * abs(CAST(fv * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END AS uplift
FROM sums
