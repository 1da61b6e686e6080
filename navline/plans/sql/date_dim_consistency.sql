WITH src AS (SELECT *, CASE WHEN DateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS d FROM date_dim),
c AS (SELECT CAST(COUNT(*) AS BIGINT) AS rows_checked,
  CAST(COUNT(*) FILTER (WHERE "DateKey" IS DISTINCT FROM (CAST(strftime(d, '%Y%m%d') AS INTEGER))) AS BIGINT) AS "DateKey",
  CAST(COUNT(*) FILTER (WHERE "Date" IS DISTINCT FROM (CAST(date_diff('day', DATE '1899-12-30', d) AS INTEGER))) AS BIGINT) AS "Date",
  CAST(COUNT(*) FILTER (WHERE "DayNumber" IS DISTINCT FROM (CAST(day(d) AS INTEGER))) AS BIGINT) AS "DayNumber",
  CAST(COUNT(*) FILTER (WHERE "DayName" IS DISTINCT FROM (strftime(d, '%A'))) AS BIGINT) AS "DayName",
  CAST(COUNT(*) FILTER (WHERE "DayOfWeekISO" IS DISTINCT FROM (CAST(isodow(d) AS INTEGER))) AS BIGINT) AS "DayOfWeekISO",
  CAST(COUNT(*) FILTER (WHERE "WeekOfYear" IS DISTINCT FROM (CAST(weekofyear(d) AS INTEGER))) AS BIGINT) AS "WeekOfYear",
  CAST(COUNT(*) FILTER (WHERE "Month" IS DISTINCT FROM (CAST(month(d) AS INTEGER))) AS BIGINT) AS "Month",
  CAST(COUNT(*) FILTER (WHERE "MonthName" IS DISTINCT FROM (strftime(d, '%B'))) AS BIGINT) AS "MonthName",
  CAST(COUNT(*) FILTER (WHERE "MonthShort" IS DISTINCT FROM (strftime(d, '%b'))) AS BIGINT) AS "MonthShort",
  CAST(COUNT(*) FILTER (WHERE "Quarter" IS DISTINCT FROM ('Q' || CAST(quarter(d) AS VARCHAR))) AS BIGINT) AS "Quarter",
  CAST(COUNT(*) FILTER (WHERE "QuarterNum" IS DISTINCT FROM (CAST(quarter(d) AS INTEGER))) AS BIGINT) AS "QuarterNum",
  CAST(COUNT(*) FILTER (WHERE "Year" IS DISTINCT FROM (CAST(year(d) AS INTEGER))) AS BIGINT) AS "Year",
  CAST(COUNT(*) FILTER (WHERE "YearQuarter" IS DISTINCT FROM (CAST(year(d) AS VARCHAR) || ' Q' || CAST(quarter(d) AS VARCHAR))) AS BIGINT) AS "YearQuarter",
  CAST(COUNT(*) FILTER (WHERE "YearMonth" IS DISTINCT FROM (strftime(d, '%Y-%m'))) AS BIGINT) AS "YearMonth",
  CAST(COUNT(*) FILTER (WHERE "MonthStartFlag" IS DISTINCT FROM (CASE WHEN day(d) = 1 THEN 'Yes' ELSE 'No' END)) AS BIGINT) AS "MonthStartFlag",
  CAST(COUNT(*) FILTER (WHERE "MonthEndFlag" IS DISTINCT FROM (CASE WHEN d = last_day(d) THEN 'Yes' ELSE 'No' END)) AS BIGINT) AS "MonthEndFlag",
  CAST(COUNT(*) FILTER (WHERE "QuarterStartFlag" IS DISTINCT FROM (CASE WHEN d = CAST(date_trunc('quarter', d) AS DATE) THEN 'Yes' ELSE 'No' END)) AS BIGINT) AS "QuarterStartFlag",
  CAST(COUNT(*) FILTER (WHERE "QuarterEndFlag" IS DISTINCT FROM (CASE WHEN d = last_day(CAST(date_trunc('quarter', d) AS DATE) + INTERVAL 2 MONTH) THEN 'Yes' ELSE 'No' END)) AS BIGINT) AS "QuarterEndFlag",
  CAST(COUNT(*) FILTER (WHERE "YearStartFlag" IS DISTINCT FROM (CASE WHEN month(d) = 1 AND day(d) = 1 THEN 'Yes' ELSE 'No' END)) AS BIGINT) AS "YearStartFlag",
  CAST(COUNT(*) FILTER (WHERE "YearEndFlag" IS DISTINCT FROM (CASE WHEN month(d) = 12 AND day(d) = 31 THEN 'Yes' ELSE 'No' END)) AS BIGINT) AS "YearEndFlag",
  CAST(COUNT(*) FILTER (WHERE "IsWeekendFlag" IS DISTINCT FROM (CASE WHEN isodow(d) >= 6 THEN 'Yes' ELSE 'No' END)) AS BIGINT) AS "IsWeekendFlag"
FROM src)
SELECT 'DateKey' AS column_name, rows_checked, "DateKey" AS mismatches FROM c
UNION ALL
SELECT 'Date' AS column_name, rows_checked, "Date" AS mismatches FROM c
UNION ALL
SELECT 'DayNumber' AS column_name, rows_checked, "DayNumber" AS mismatches FROM c
UNION ALL
SELECT 'DayName' AS column_name, rows_checked, "DayName" AS mismatches FROM c
UNION ALL
SELECT 'DayOfWeekISO' AS column_name, rows_checked, "DayOfWeekISO" AS mismatches FROM c
UNION ALL
SELECT 'WeekOfYear' AS column_name, rows_checked, "WeekOfYear" AS mismatches FROM c
UNION ALL
SELECT 'Month' AS column_name, rows_checked, "Month" AS mismatches FROM c
UNION ALL
SELECT 'MonthName' AS column_name, rows_checked, "MonthName" AS mismatches FROM c
UNION ALL
SELECT 'MonthShort' AS column_name, rows_checked, "MonthShort" AS mismatches FROM c
UNION ALL
SELECT 'Quarter' AS column_name, rows_checked, "Quarter" AS mismatches FROM c
UNION ALL
SELECT 'QuarterNum' AS column_name, rows_checked, "QuarterNum" AS mismatches FROM c
UNION ALL
SELECT 'Year' AS column_name, rows_checked, "Year" AS mismatches FROM c
UNION ALL
SELECT 'YearQuarter' AS column_name, rows_checked, "YearQuarter" AS mismatches FROM c
UNION ALL
SELECT 'YearMonth' AS column_name, rows_checked, "YearMonth" AS mismatches FROM c
UNION ALL
SELECT 'MonthStartFlag' AS column_name, rows_checked, "MonthStartFlag" AS mismatches FROM c
UNION ALL
SELECT 'MonthEndFlag' AS column_name, rows_checked, "MonthEndFlag" AS mismatches FROM c
UNION ALL
SELECT 'QuarterStartFlag' AS column_name, rows_checked, "QuarterStartFlag" AS mismatches FROM c
UNION ALL
SELECT 'QuarterEndFlag' AS column_name, rows_checked, "QuarterEndFlag" AS mismatches FROM c
UNION ALL
SELECT 'YearStartFlag' AS column_name, rows_checked, "YearStartFlag" AS mismatches FROM c
UNION ALL
SELECT 'YearEndFlag' AS column_name, rows_checked, "YearEndFlag" AS mismatches FROM c
UNION ALL
SELECT 'IsWeekendFlag' AS column_name, rows_checked, "IsWeekendFlag" AS mismatches FROM c
