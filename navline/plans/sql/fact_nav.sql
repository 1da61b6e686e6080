WITH nv AS (SELECT * FROM nav QUALIFY row_number() OVER (PARTITION BY NAVID ORDER BY LoadedAt DESC) = 1)
SELECT NAVID AS nav_id, FundID AS fund_id, ValuationDateKey AS date_id, CASE WHEN ValuationDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(ValuationDateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS valuation_date,
  QuarterEnd AS quarter_end, QuarterSequence AS quarter_sequence, NAV AS nav_amount,
  UnfundedCommitment AS unfunded_commitment, Currency AS currency, FXRateToCHF AS fx_rate_to_chf,
  NAVCHF AS nav_amount_chf, UnfundedCommitmentCHF AS unfunded_commitment_chf,
  ValuationStatus AS valuation_status, LoadedAt AS loaded_at
FROM nv
