WITH s AS (SELECT * FROM asset_snapshots QUALIFY row_number() OVER (PARTITION BY AssetID ORDER BY ValuationDateKey DESC, AssetSnapshotID DESC) = 1),
d AS (SELECT f.Manager, a.FundID, a.ExitDateKey, CumulativeInvestedCHF AS i, CumulativeProceedsCHF + FairValueCHF AS v FROM (SELECT DISTINCT AssetID, FundID, ExitDateKey FROM assets) a
  JOIN s ON s.AssetID = a.AssetID JOIN (SELECT DISTINCT FundID, Manager FROM funds) f ON f.FundID = a.FundID),
m AS (SELECT Manager, count(DISTINCT FundID) AS funds, count(*) AS deals, count(ExitDateKey) AS exits, CAST(sum(i) AS DECIMAL(38,2)) AS inv, CAST(sum(v) AS DECIMAL(38,2)) AS val,
  coalesce(sum(i - v) FILTER (v < i), 0) AS losses, coalesce(sum(v - i) FILTER (v > i), 0) AS gains, max(v - i) AS best FROM d GROUP BY Manager)
SELECT Manager AS manager, funds AS fund_count, deals AS deal_count, exits AS exited_count, inv AS invested_chf, val AS value_chf,
  CASE WHEN inv <> 0 THEN CAST(sign(val) * ((2 * abs(CAST(val * 100 AS HUGEINT)) * 1000000 + abs(CAST(inv * 100 AS HUGEINT))) // (2 * abs(CAST(inv * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END AS gross_moic, CASE WHEN inv <> 0 THEN CAST(sign(losses) * ((2 * abs(CAST(losses * 100 AS HUGEINT)) * 1000000 + abs(CAST(inv * 100 AS HUGEINT))) // (2 * abs(CAST(inv * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END AS loss_ratio, CASE WHEN gains <> 0 THEN CAST(sign(best) * ((2 * abs(CAST(best * 100 AS HUGEINT)) * 1000000 + abs(CAST(gains * 100 AS HUGEINT))) // (2 * abs(CAST(gains * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END AS best_deal_share FROM m
