WITH g AS (
  SELECT upper(trim(Currency)) AS currency, COUNT(DISTINCT FundID) AS fund_count,
    CAST(COALESCE(SUM(NAVCHF), 0) AS DECIMAL(38,2)) AS nav_chf, CAST(COALESCE(SUM(UnfundedCommitmentCHF), 0) AS DECIMAL(38,2)) AS unfunded_chf
  FROM (SELECT * FROM nav QUALIFY row_number() OVER (PARTITION BY NAVID ORDER BY LoadedAt DESC) = 1) WHERE ValuationDateKey = 20251231 GROUP BY 1
),
t AS (SELECT g.*, SUM(nav_chf) OVER () AS total FROM g)
SELECT currency, fund_count, nav_chf, unfunded_chf, CASE WHEN (total) IS NULL OR (total) = 0 OR (nav_chf) IS NULL THEN NULL ELSE CAST(sign(nav_chf) * sign(total) * ((2 * abs(CAST((nav_chf) * 10000000000 AS HUGEINT)) * 1000000 + abs(CAST((total) * 10000000000 AS HUGEINT))) // (2 * abs(CAST((total) * 10000000000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END AS share_of_nav FROM t
