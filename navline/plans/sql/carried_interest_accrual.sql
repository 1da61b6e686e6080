WITH cf AS (SELECT * FROM cashflows QUALIFY row_number() OVER (PARTITION BY CashflowID ORDER BY LoadedAt DESC) = 1),
nv AS (SELECT * FROM nav QUALIFY row_number() OVER (PARTITION BY NAVID ORDER BY LoadedAt DESC) = 1),
fd AS (SELECT * FROM funds QUALIFY row_number() OVER (PARTITION BY FundID ORDER BY FundID) = 1),
flows AS (SELECT FundID, CASE WHEN DateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS d, Amount FROM cf WHERE Amount IS NOT NULL),
snaps AS (
  SELECT n.NAVID, n.FundID, n.ValuationDateKey, n.NAV, CASE WHEN n.ValuationDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(n.ValuationDateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS v, f.CarryRate AS carry,
    CAST(f.PreferredReturnRate AS DOUBLE) AS rate
  FROM nv n JOIN fd f ON f.FundID = n.FundID
),
sums AS (
  SELECT s.NAVID, s.FundID, s.ValuationDateKey, s.NAV, s.carry, s.NAV + COALESCE(SUM(c.Amount), 0) AS profit,
    CASE WHEN s.rate > -1 THEN COALESCE(SUM(-CAST(c.Amount AS DOUBLE) * POW(1 + s.rate, (s.v - c.d) / 365.0)), 0) END AS owed
  FROM snaps s LEFT JOIN flows c ON c.FundID = s.FundID AND c.d <= s.v
  WHERE s.v IS NOT NULL
  GROUP BY s.NAVID, s.FundID, s.ValuationDateKey, s.NAV, s.carry, s.rate
)
SELECT NAVID AS nav_id, FundID AS fund_id, ValuationDateKey AS valuation_date_key, NAV AS nav_amount, profit,
  owed AS hurdle_balance,
  CASE WHEN owed IS NOT NULL THEN GREATEST(0, LEAST(CAST(NAV AS DOUBLE) - owed, CAST(carry AS DOUBLE) * CAST(profit AS DOUBLE))) END AS carried_interest
FROM sums
