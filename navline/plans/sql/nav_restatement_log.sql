WITH g AS (
  SELECT NAVID, COUNT(DISTINCT LoadedAt) AS deliveries,
    arg_max_null(FundID, LoadedAt) AS c_fund,
    arg_max_null(ValuationDateKey, LoadedAt) AS c_key,
    MIN(LoadedAt) AS first_loaded_at, MAX(LoadedAt) AS current_loaded_at,
    arg_min_null(NAV, LoadedAt) AS first_nav, arg_max_null(NAV, LoadedAt) AS current_nav,
    arg_min_null(NAVCHF, LoadedAt) AS first_chf, arg_max_null(NAVCHF, LoadedAt) AS current_chf,
    arg_min_null(ValuationStatus, LoadedAt) AS first_status, arg_max_null(ValuationStatus, LoadedAt) AS current_status
  FROM nav GROUP BY NAVID
)
SELECT NAVID AS nav_id, c_fund AS fund_id, c_key AS valuation_date_key, CAST(deliveries AS BIGINT) AS deliveries,
  first_loaded_at, current_loaded_at, first_nav, current_nav, CAST(current_nav - first_nav AS DECIMAL(38,2)) AS nav_change,
  CAST(current_chf - first_chf AS DECIMAL(38,2)) AS nav_change_chf, first_status, current_status
FROM g WHERE deliveries > 1
