SELECT 'funds' AS table_name, 'dup_id' AS "check", CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows_checked,
  CAST(COALESCE(SUM(CASE WHEN n > 1 THEN n END), 0) AS BIGINT) AS violations FROM (SELECT COUNT(*) AS n FROM funds GROUP BY "FundID")
UNION ALL
SELECT 'investors' AS table_name, 'dup_id' AS "check", CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows_checked,
  CAST(COALESCE(SUM(CASE WHEN n > 1 THEN n END), 0) AS BIGINT) AS violations FROM (SELECT COUNT(*) AS n FROM investors GROUP BY "InvestorID")
UNION ALL
SELECT 'commitments' AS table_name, 'dup_id' AS "check", CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows_checked,
  CAST(COALESCE(SUM(CASE WHEN n > 1 THEN n END), 0) AS BIGINT) AS violations FROM (SELECT COUNT(*) AS n FROM commitments GROUP BY "CommitmentID")
UNION ALL
SELECT 'cashflows' AS table_name, 'dup_id' AS "check", CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows_checked,
  CAST(COALESCE(SUM(CASE WHEN n > 1 THEN n END), 0) AS BIGINT) AS violations FROM (SELECT COUNT(*) AS n FROM cashflows GROUP BY "CashflowID")
UNION ALL
SELECT 'investor_cashflows' AS table_name, 'dup_id' AS "check", CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows_checked,
  CAST(COALESCE(SUM(CASE WHEN n > 1 THEN n END), 0) AS BIGINT) AS violations FROM (SELECT COUNT(*) AS n FROM investor_cashflows GROUP BY "InvestorCashflowID")
UNION ALL
SELECT 'nav' AS table_name, 'dup_id' AS "check", CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows_checked,
  CAST(COALESCE(SUM(CASE WHEN n > 1 THEN n END), 0) AS BIGINT) AS violations FROM (SELECT COUNT(*) AS n FROM nav GROUP BY "NAVID")
UNION ALL
SELECT 'assets' AS table_name, 'dup_id' AS "check", CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows_checked,
  CAST(COALESCE(SUM(CASE WHEN n > 1 THEN n END), 0) AS BIGINT) AS violations FROM (SELECT COUNT(*) AS n FROM assets GROUP BY "AssetID")
UNION ALL
SELECT 'asset_snapshots' AS table_name, 'dup_id' AS "check", CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows_checked,
  CAST(COALESCE(SUM(CASE WHEN n > 1 THEN n END), 0) AS BIGINT) AS violations FROM (SELECT COUNT(*) AS n FROM asset_snapshots GROUP BY "AssetSnapshotID")
UNION ALL
SELECT 'fx_rates' AS table_name, 'dup_id' AS "check", CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows_checked,
  CAST(COALESCE(SUM(CASE WHEN n > 1 THEN n END), 0) AS BIGINT) AS violations FROM (SELECT COUNT(*) AS n FROM fx_rates GROUP BY "FXRateID")
UNION ALL
SELECT 'date_dim' AS table_name, 'dup_id' AS "check", CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows_checked,
  CAST(COALESCE(SUM(CASE WHEN n > 1 THEN n END), 0) AS BIGINT) AS violations FROM (SELECT COUNT(*) AS n FROM date_dim GROUP BY "DateKey")
UNION ALL
SELECT 'nav', 'dup_grain', CAST(COALESCE(SUM(n), 0) AS BIGINT), CAST(COALESCE(SUM(CASE WHEN k > 1 THEN n END), 0) AS BIGINT)
FROM (SELECT COUNT(*) AS n, COUNT(DISTINCT NAVID) AS k FROM nav GROUP BY FundID, ValuationDateKey)
UNION ALL
SELECT 'asset_snapshots', 'dup_grain', CAST(COALESCE(SUM(n), 0) AS BIGINT), CAST(COALESCE(SUM(CASE WHEN k > 1 THEN n END), 0) AS BIGINT)
FROM (SELECT COUNT(*) AS n, COUNT(DISTINCT AssetSnapshotID) AS k FROM asset_snapshots GROUP BY AssetID, ValuationDateKey)
UNION ALL
SELECT 'commitments', 'orphan_fund', CAST(COUNT(*) AS BIGINT),
  CAST(COUNT(*) FILTER (WHERE FundID IS NOT NULL AND FundID NOT IN (SELECT FundID FROM funds WHERE FundID IS NOT NULL)) AS BIGINT) FROM commitments
UNION ALL
SELECT 'cashflows', 'orphan_fund', CAST(COUNT(*) AS BIGINT),
  CAST(COUNT(*) FILTER (WHERE FundID IS NOT NULL AND FundID NOT IN (SELECT FundID FROM funds WHERE FundID IS NOT NULL)) AS BIGINT) FROM cashflows
UNION ALL
SELECT 'investor_cashflows', 'orphan_fund', CAST(COUNT(*) AS BIGINT),
  CAST(COUNT(*) FILTER (WHERE FundID IS NOT NULL AND FundID NOT IN (SELECT FundID FROM funds WHERE FundID IS NOT NULL)) AS BIGINT) FROM investor_cashflows
UNION ALL
SELECT 'nav', 'orphan_fund', CAST(COUNT(*) AS BIGINT),
  CAST(COUNT(*) FILTER (WHERE FundID IS NOT NULL AND FundID NOT IN (SELECT FundID FROM funds WHERE FundID IS NOT NULL)) AS BIGINT) FROM nav
UNION ALL
SELECT 'assets', 'orphan_fund', CAST(COUNT(*) AS BIGINT),
  CAST(COUNT(*) FILTER (WHERE FundID IS NOT NULL AND FundID NOT IN (SELECT FundID FROM funds WHERE FundID IS NOT NULL)) AS BIGINT) FROM assets
UNION ALL
SELECT 'asset_snapshots', 'orphan_fund', CAST(COUNT(*) AS BIGINT),
  CAST(COUNT(*) FILTER (WHERE FundID IS NOT NULL AND FundID NOT IN (SELECT FundID FROM funds WHERE FundID IS NOT NULL)) AS BIGINT) FROM asset_snapshots
UNION ALL
SELECT 'commitments', 'orphan_investor', CAST(COUNT(*) AS BIGINT),
  CAST(COUNT(*) FILTER (WHERE InvestorID IS NOT NULL AND InvestorID NOT IN (SELECT InvestorID FROM investors WHERE InvestorID IS NOT NULL)) AS BIGINT) FROM commitments
UNION ALL
SELECT 'investor_cashflows', 'orphan_investor', CAST(COUNT(*) AS BIGINT),
  CAST(COUNT(*) FILTER (WHERE InvestorID IS NOT NULL AND InvestorID NOT IN (SELECT InvestorID FROM investors WHERE InvestorID IS NOT NULL)) AS BIGINT) FROM investor_cashflows
UNION ALL
SELECT 'investor_cashflows', 'orphan_cashflow', CAST(COUNT(*) AS BIGINT),
  CAST(COUNT(*) FILTER (WHERE CashflowID IS NOT NULL AND CashflowID NOT IN (SELECT CashflowID FROM cashflows WHERE CashflowID IS NOT NULL)) AS BIGINT) FROM investor_cashflows
UNION ALL
SELECT 'cashflows', 'orphan_asset', CAST(COUNT(*) AS BIGINT),
  CAST(COUNT(*) FILTER (WHERE AssetID IS NOT NULL AND AssetID NOT IN (SELECT AssetID FROM assets WHERE AssetID IS NOT NULL)) AS BIGINT) FROM cashflows
UNION ALL
SELECT 'asset_snapshots', 'orphan_asset', CAST(COUNT(*) AS BIGINT),
  CAST(COUNT(*) FILTER (WHERE AssetID IS NOT NULL AND AssetID NOT IN (SELECT AssetID FROM assets WHERE AssetID IS NOT NULL)) AS BIGINT) FROM asset_snapshots
