SELECT "DateKey", "Date", "DayNumber", "DayName", "DayOfWeekISO", "WeekOfYear", "Month", "MonthName", "MonthShort", "Quarter", "QuarterNum", "Year", "YearQuarter", "YearMonth", "MonthStartFlag", "MonthEndFlag", "QuarterStartFlag", "QuarterEndFlag", "YearStartFlag", "YearEndFlag", "IsWeekendFlag"
FROM date_dim
WHERE "DateKey" IS NOT NULL AND "Date" IS NOT NULL AND "DayNumber" IS NOT NULL AND "DayName" IS NOT NULL AND "DayOfWeekISO" IS NOT NULL AND "WeekOfYear" IS NOT NULL AND "Month" IS NOT NULL AND "MonthName" IS NOT NULL AND "MonthShort" IS NOT NULL AND "Quarter" IS NOT NULL AND "QuarterNum" IS NOT NULL AND "Year" IS NOT NULL AND "YearQuarter" IS NOT NULL AND "YearMonth" IS NOT NULL AND "MonthStartFlag" IS NOT NULL AND "MonthEndFlag" IS NOT NULL AND "QuarterStartFlag" IS NOT NULL AND "QuarterEndFlag" IS NOT NULL AND "YearStartFlag" IS NOT NULL AND "YearEndFlag" IS NOT NULL AND "IsWeekendFlag" IS NOT NULL AND coalesce(length("DayName") <= 20, true) AND coalesce(length("MonthName") <= 20, true) AND coalesce(length("MonthShort") <= 10, true) AND coalesce(length("Quarter") <= 20, true) AND coalesce(length("YearQuarter") <= 20, true) AND coalesce(length("YearMonth") <= 20, true) AND coalesce(length("MonthStartFlag") <= 20, true) AND coalesce(length("MonthEndFlag") <= 20, true) AND coalesce(length("QuarterStartFlag") <= 20, true) AND coalesce(length("QuarterEndFlag") <= 20, true) AND coalesce(length("YearStartFlag") <= 20, true) AND coalesce(length("YearEndFlag") <= 20, true) AND coalesce(length("IsWeekendFlag") <= 20, true)
