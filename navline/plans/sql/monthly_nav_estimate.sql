WITH cf AS (
  SELECT FundID, Amount, CASE WHEN DateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS d
  FROM (SELECT * FROM cashflows QUALIFY row_number() OVER (PARTITION BY CashflowID ORDER BY LoadedAt DESC) = 1)
),
nv AS (
  SELECT * FROM (
    SELECT *, CASE WHEN ValuationDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(ValuationDateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS d
    FROM (SELECT * FROM nav QUALIFY row_number() OVER (PARTITION BY NAVID ORDER BY LoadedAt DESC) = 1)
  ) WHERE d IS NOT NULL
),
fx AS (
  SELECT FXRateID, FXRate, upper(trim(FromCurrency)) AS c,
    CASE WHEN DateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS d
  FROM fx_rates WHERE upper(trim(ToCurrency)) = 'CHF'
),
months AS (SELECT DISTINCT last_day(CAST(range AS DATE)) AS m FROM range(DATE '1900-01-01', DATE '2026-01-01', INTERVAL 1 MONTH)),
based AS (
  SELECT v.*, m FROM nv v JOIN months ON v.d <= m
  QUALIFY row_number() OVER (PARTITION BY FundID, m ORDER BY d DESC, NAVID DESC) = 1
),
moved AS (
  SELECT b.*, (SELECT COALESCE(SUM(-Amount), 0) FROM cf WHERE cf.FundID = b.FundID AND cf.d > b.d AND cf.d <= b.m) AS flow FROM based b
),
wanted AS (SELECT DISTINCT upper(trim(Currency)) AS c, m FROM based),
rated AS (SELECT w.c, w.m, FXRate FROM wanted w JOIN fx ON fx.c = w.c AND fx.d <= w.m QUALIFY row_number() OVER (PARTITION BY w.c, w.m ORDER BY fx.d DESC, FXRateID DESC) = 1)
SELECT FundID AS fund_id, moved.m AS month_end, NAVID AS base_nav_id, d AS base_date, CAST(flow AS DECIMAL(38,2)) AS net_flow,
  CAST(NAV + flow AS DECIMAL(38,2)) AS estimated_nav, CAST(FXRate AS DECIMAL(18,6)) AS fx_rate,
  CAST(round(CAST(NAV + flow AS DECIMAL(19,2)) * CAST(FXRate AS DECIMAL(18,6)), 2) AS DECIMAL(38,2)) AS estimated_nav_chf
FROM moved LEFT JOIN rated ON rated.c = upper(trim(Currency)) AND rated.m = moved.m
