WITH a AS (SELECT DISTINCT AssetID, FundID, EntryCostCHF, ExitDateKey,
    CASE WHEN EntryDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(EntryDateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS e,
    CASE WHEN ExitDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(ExitDateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS x FROM assets),
f AS (SELECT DISTINCT FundID, InvestmentPeriodYears AS ip, FundLifeYears AS life,
    CASE WHEN FirstCloseDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(FirstCloseDateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS c FROM funds),
held AS (SELECT a.AssetID, a.FundID, a.e, a.EntryCostCHF, CAST(unnest(generate_series(a.e, least(coalesce(a.x - 1, DATE '2025-12-31'), DATE '2025-12-31'), INTERVAL 1 DAY)) AS DATE) AS d
  FROM a WHERE a.e IS NOT NULL AND (a.x IS NOT NULL OR a.ExitDateKey IS NULL)),
phased AS (SELECT h.*, CASE WHEN d < c THEN 'before first close' WHEN d < c + to_years(ip) THEN 'investment period'
    WHEN d < c + to_years(life) THEN 'harvest' ELSE 'past term' END AS phase FROM held h JOIN f USING (FundID) WHERE c IS NOT NULL)
SELECT AssetID AS asset_id, phase, FundID AS fund_id, min(d) AS from_date, max(d) AS to_date, CAST(count(*) AS INTEGER) AS days,
  min(d) = any_value(e) AS bought_in_phase, any_value(EntryCostCHF) AS entry_cost_chf
FROM phased GROUP BY AssetID, phase, FundID
