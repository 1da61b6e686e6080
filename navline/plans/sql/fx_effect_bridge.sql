WITH nv AS (SELECT * FROM nav QUALIFY row_number() OVER (PARTITION BY NAVID ORDER BY LoadedAt DESC) = 1),
b AS (
  SELECT NAVID AS nav_id, FundID AS fund_id, ValuationDateKey AS valuation_date_key, Currency AS currency,
    CAST(COALESCE(lag(NAV) OVER w, 0) AS DECIMAL(19,2)) AS opening_nav, NAV AS closing_nav,
    COALESCE(lag(FXRateToCHF) OVER w, FXRateToCHF) AS opening_rate, FXRateToCHF AS closing_rate,
    CAST(NAVCHF - COALESCE(lag(NAVCHF) OVER w, 0) AS DECIMAL(38,2)) AS nav_change_chf
  FROM nv
  WINDOW w AS (PARTITION BY FundID ORDER BY ValuationDateKey ASC NULLS FIRST, NAVID ASC)
),
e AS (
  SELECT *, CAST(round((closing_nav - opening_nav) * opening_rate, 2) AS DECIMAL(38,2)) AS local_effect_chf,
    CAST(round(closing_nav * (closing_rate - opening_rate), 2) AS DECIMAL(38,2)) AS currency_effect_chf
  FROM b
)
SELECT *, CAST(nav_change_chf - local_effect_chf - currency_effect_chf AS DECIMAL(38,2)) AS residual_chf FROM e
