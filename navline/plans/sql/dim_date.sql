SELECT DateKey AS date_id, CASE WHEN DateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS full_date, DayNumber AS day_number, DayName AS day_name,
  DayOfWeekISO AS day_of_week_iso, WeekOfYear AS week_of_year, Month AS month_number, MonthName AS month_name,
  MonthShort AS month_short, Quarter AS quarter_label, QuarterNum AS quarter_number, Year AS calendar_year,
  YearQuarter AS year_quarter, YearMonth AS year_month, MonthStartFlag AS month_start_flag,
  MonthEndFlag AS month_end_flag, QuarterStartFlag AS quarter_start_flag, QuarterEndFlag AS quarter_end_flag,
  YearStartFlag AS year_start_flag, YearEndFlag AS year_end_flag, IsWeekendFlag AS is_weekend_flag
FROM date_dim
