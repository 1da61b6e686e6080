WITH cf AS (SELECT * FROM cashflows QUALIFY row_number() OVER (PARTITION BY CashflowID ORDER BY LoadedAt DESC) = 1),
nv AS (SELECT * FROM nav QUALIFY row_number() OVER (PARTITION BY NAVID ORDER BY LoadedAt DESC) = 1),
fd AS (SELECT * FROM funds QUALIFY row_number() OVER (PARTITION BY FundID ORDER BY FundID) = 1),
sums AS (
  SELECT n.NAVID, n.FundID, n.ValuationDateKey AS k, n.NAVCHF AS n, SUM(CASE WHEN c.AmountCHF < 0 THEN -c.AmountCHF END) AS p,
    SUM(CASE WHEN c.AmountCHF > 0 THEN c.AmountCHF END) AS d
  FROM nv n LEFT JOIN cf c ON c.FundID = n.FundID AND c.DateKey <= n.ValuationDateKey GROUP BY ALL
),
attributes AS (
  SELECT s.*, unnest([
    {'a': 'geography', 'v': Geography}, {'a': 'sub_strategy', 'v': SubStrategy}, {'a': 'sector_focus', 'v': SectorFocus},
    {'a': 'manager', 'v': Manager}, {'a': 'domicile', 'v': Domicile}, {'a': 'fund_status', 'v': Status},
    {'a': 'base_currency', 'v': BaseCurrency}]) AS x
  FROM sums s LEFT JOIN fd f ON f.FundID = s.FundID
),
pooled AS (
  SELECT k AS valuation_date_key, x.a AS attribute, x.v AS attribute_value, COUNT(DISTINCT FundID) AS fund_count,
    CAST(COALESCE(SUM(p), 0) AS DECIMAL(38,2)) AS paid_in_chf, CAST(COALESCE(SUM(d), 0) AS DECIMAL(38,2)) AS distributions_chf,
    CAST(COALESCE(SUM(n), 0) AS DECIMAL(38,2)) AS nav_chf
  FROM attributes GROUP BY ALL
)
SELECT *, CAST(ROUND(CAST(distributions_chf AS DOUBLE) / NULLIF(paid_in_chf, 0), 6) AS DECIMAL(38,6)) AS dpi,
  CAST(ROUND(CAST(nav_chf AS DOUBLE) / NULLIF(paid_in_chf, 0), 6) AS DECIMAL(38,6)) AS rvpi,
  CAST(ROUND(CAST(distributions_chf + nav_chf AS DOUBLE) / NULLIF(paid_in_chf, 0), 6) AS DECIMAL(38,6)) AS tvpi
FROM pooled
