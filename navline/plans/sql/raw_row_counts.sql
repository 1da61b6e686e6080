SELECT 'funds' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM funds
UNION ALL
SELECT 'investors' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM investors
UNION ALL
SELECT 'commitments' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM commitments
UNION ALL
SELECT 'cashflows' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM cashflows
UNION ALL
SELECT 'investor_cashflows' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM investor_cashflows
UNION ALL
SELECT 'nav' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM nav
UNION ALL
SELECT 'assets' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM assets
UNION ALL
SELECT 'asset_snapshots' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM asset_snapshots
UNION ALL
SELECT 'fx_rates' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM fx_rates
UNION ALL
SELECT 'date_dim' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM date_dim
