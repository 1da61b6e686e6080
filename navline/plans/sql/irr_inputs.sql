WITH cf AS (SELECT * FROM cashflows QUALIFY row_number() OVER (PARTITION BY CashflowID ORDER BY LoadedAt DESC) = 1), nv AS (SELECT * FROM nav QUALIFY row_number() OVER (PARTITION BY NAVID ORDER BY LoadedAt DESC) = 1), fd AS (SELECT * FROM funds QUALIFY row_number() OVER (PARTITION BY FundID ORDER BY FundID) = 1),
irr AS (
  SELECT n.NAVID AS nav_id, n.FundID AS fund_id, CASE WHEN n.ValuationDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(n.ValuationDateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS valuation_date,
    n.QuarterSequence AS quarter_sequence, CASE WHEN c.DateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(c.DateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS irr_event_date, c.AmountCHF AS irr_cashflow_amount_chf,
    'ACTUAL_CASHFLOW' AS irr_row_type
  FROM nv n JOIN cf c ON c.FundID = n.FundID AND CASE WHEN c.DateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(c.DateKey AS VARCHAR), '%Y%m%d') AS DATE) END <= CASE WHEN n.ValuationDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(n.ValuationDateKey AS VARCHAR), '%Y%m%d') AS DATE) END
  UNION ALL
  SELECT n.NAVID, n.FundID, CASE WHEN n.ValuationDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(n.ValuationDateKey AS VARCHAR), '%Y%m%d') AS DATE) END, n.QuarterSequence, CASE WHEN n.ValuationDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(n.ValuationDateKey AS VARCHAR), '%Y%m%d') AS DATE) END, n.NAVCHF,
    'TERMINAL_NAV'
  FROM nv n
)
SELECT i.nav_id, i.fund_id, f.FundName AS fund_name, f.VintageYear AS vintage_year, i.valuation_date,
  i.quarter_sequence, i.irr_event_date, i.irr_cashflow_amount_chf, i.irr_row_type
FROM irr i LEFT JOIN fd f ON f.FundID = i.fund_id
