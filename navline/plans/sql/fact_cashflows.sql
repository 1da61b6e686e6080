WITH cf AS (SELECT * FROM cashflows QUALIFY row_number() OVER (PARTITION BY CashflowID ORDER BY LoadedAt DESC) = 1)
SELECT CashflowID AS cashflow_id, CashflowRef AS cashflow_ref, FundID AS fund_id, DateKey AS date_id,
  NoticeDateKey AS notice_date_id, DueDateKey AS due_date_id, AssetID AS asset_id, AssetCode AS asset_code,
  CASE WHEN DateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS cashflow_date, CASE WHEN NoticeDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(NoticeDateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS notice_date, CASE WHEN DueDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(DueDateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS due_date,
  Type AS cashflow_type, CashflowCategory AS cashflow_category, Amount AS amount, Currency AS currency,
  FXRateToCHF AS fx_rate_to_chf, AmountCHF AS amount_chf,
  CAST(CASE WHEN Amount < 0 THEN -Amount ELSE 0 END AS DECIMAL(19,2)) AS paid_in_amount, CAST(CASE WHEN Amount > 0 THEN Amount ELSE 0 END AS DECIMAL(19,2)) AS distribution_amount,
  CAST(CASE WHEN AmountCHF < 0 THEN -AmountCHF ELSE 0 END AS DECIMAL(19,2)) AS paid_in_amount_chf, CAST(CASE WHEN AmountCHF > 0 THEN AmountCHF ELSE 0 END AS DECIMAL(19,2)) AS distribution_amount_chf,
  Amount AS signed_amount, AmountCHF AS signed_amount_chf, Quarter AS quarter, Status AS status,
  BatchID AS batch_id, LoadedAt AS loaded_at
FROM cf
