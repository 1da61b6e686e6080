WITH cf AS (SELECT * FROM cashflows QUALIFY row_number() OVER (PARTITION BY CashflowID ORDER BY LoadedAt DESC) = 1),
calls AS (SELECT FundID, -Amount AS paid, CASE WHEN DateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS d
  FROM cf WHERE FundID IS NOT NULL AND Amount < 0),
starts AS (SELECT *, CASE WHEN d - lag(d) OVER (PARTITION BY FundID ORDER BY d) < 30 THEN 0 ELSE 1 END AS s FROM calls WHERE d IS NOT NULL),
numbered AS (SELECT *, sum(s) OVER (PARTITION BY FundID ORDER BY d ROWS UNBOUNDED PRECEDING) AS k FROM starts),
campaigns AS (SELECT FundID, k, min(d) AS a, max(d) AS b, count(*) AS n, CAST(sum(paid) AS DECIMAL(38,2)) AS called FROM numbered GROUP BY FundID, k)
SELECT FundID AS fund_id, a AS start_date, b AS end_date, n AS call_count, called, CAST(a - lag(b) OVER (PARTITION BY FundID ORDER BY a) AS INTEGER) AS pause_days FROM campaigns
