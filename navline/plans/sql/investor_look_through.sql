WITH newest AS (
  SELECT * FROM asset_snapshots WHERE ValuationDateKey <= 20251231
  QUALIFY row_number() OVER (PARTITION BY AssetID ORDER BY ValuationDateKey DESC, AssetSnapshotID DESC) = 1
),
held AS (
  SELECT n.AssetID, n.FundID, n.FairValueCHF AS v, a.Sector, a.Region
  FROM newest n JOIN (SELECT DISTINCT * FROM assets) a ON a.AssetID = n.AssetID
  WHERE n.FairValueCHF <> 0 AND (a.ExitDateKey IS NULL OR a.ExitDateKey > 20251231)
),
shares AS (
  SELECT InvestorID, FundID, SUM(CommitmentPctOfFund) AS p FROM (SELECT DISTINCT * FROM commitments)
  WHERE CommitmentDateKey <= 20251231 GROUP BY ALL
),
exposure AS (
  SELECT s.InvestorID AS investor_id, h.Sector AS sector, h.Region AS region, COUNT(DISTINCT h.AssetID) AS asset_count,
    CAST(ROUND(SUM(CAST(h.v AS DECIMAL(19,2)) * CAST(s.p AS DECIMAL(12,10))), 2) AS DECIMAL(38,2)) AS exposure_chf
  FROM shares s JOIN held h ON h.FundID = s.FundID GROUP BY ALL
)
SELECT *, CAST(ROUND(CAST(exposure_chf AS DOUBLE) / NULLIF(SUM(exposure_chf) OVER (PARTITION BY investor_id), 0), 6) AS DECIMAL(38,6)) AS share_of_total
FROM exposure
