WITH am AS (SELECT * FROM assets QUALIFY row_number() OVER (PARTITION BY AssetID ORDER BY AssetID) = 1),
last AS (
  SELECT * FROM asset_snapshots
  QUALIFY row_number() OVER (PARTITION BY AssetID ORDER BY ValuationDateKey DESC, AssetSnapshotID DESC) = 1
)
SELECT a.AssetID AS asset_id, a.FundID AS fund_id, CASE WHEN a.EntryDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(a.EntryDateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS entry_date, CASE WHEN a.ExitDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(a.ExitDateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS exit_date,
  CAST(date_diff('day', CASE WHEN a.EntryDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(a.EntryDateKey AS VARCHAR), '%Y%m%d') AS DATE) END, CASE WHEN a.ExitDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(a.ExitDateKey AS VARCHAR), '%Y%m%d') AS DATE) END) AS INTEGER) AS holding_days, a.EntryCost AS entry_cost,
  CASE WHEN (l.CumulativeInvested) IS NULL OR (l.CumulativeInvested) = 0 OR (l.CumulativeProceeds + l.FairValue) IS NULL THEN NULL ELSE CAST(sign(l.CumulativeProceeds + l.FairValue) * sign(l.CumulativeInvested) * ((2 * abs(CAST((l.CumulativeProceeds + l.FairValue) * 10000000000 AS HUGEINT)) * 1000000 + abs(CAST((l.CumulativeInvested) * 10000000000 AS HUGEINT))) // (2 * abs(CAST((l.CumulativeInvested) * 10000000000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END AS realized_moic
FROM am a LEFT JOIN last l ON l.AssetID = a.AssetID WHERE a.ExitDateKey IS NOT NULL
