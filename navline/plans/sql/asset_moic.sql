WITH asn AS (SELECT * FROM asset_snapshots QUALIFY row_number() OVER (PARTITION BY AssetSnapshotID ORDER BY AssetSnapshotID) = 1),
am AS (SELECT * FROM assets QUALIFY row_number() OVER (PARTITION BY AssetID ORDER BY AssetID) = 1)
SELECT s.AssetSnapshotID AS asset_snapshot_id, s.AssetID AS asset_id, s.FundID AS fund_id, am.AssetName AS asset_name,
  CASE WHEN s.ValuationDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(s.ValuationDateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS valuation_date,
  CASE WHEN (s.CumulativeInvested) IS NULL OR (s.CumulativeInvested) = 0 OR (s.CumulativeProceeds + s.FairValue) IS NULL THEN NULL ELSE CAST(sign(s.CumulativeProceeds + s.FairValue) * sign(s.CumulativeInvested) * ((2 * abs(CAST((s.CumulativeProceeds + s.FairValue) * 10000000000 AS HUGEINT)) * 1000000 + abs(CAST((s.CumulativeInvested) * 10000000000 AS HUGEINT))) // (2 * abs(CAST((s.CumulativeInvested) * 10000000000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END AS gross_moic,
  CASE WHEN (s.CumulativeInvestedCHF) IS NULL OR (s.CumulativeInvestedCHF) = 0 OR (s.CumulativeProceedsCHF + s.FairValueCHF) IS NULL THEN NULL ELSE CAST(sign(s.CumulativeProceedsCHF + s.FairValueCHF) * sign(s.CumulativeInvestedCHF) * ((2 * abs(CAST((s.CumulativeProceedsCHF + s.FairValueCHF) * 10000000000 AS HUGEINT)) * 1000000 + abs(CAST((s.CumulativeInvestedCHF) * 10000000000 AS HUGEINT))) // (2 * abs(CAST((s.CumulativeInvestedCHF) * 10000000000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END AS gross_moic_chf,
  s.GrossMOIC AS reported_moic
FROM asn s LEFT JOIN am ON am.AssetID = s.AssetID
