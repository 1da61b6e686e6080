SELECT CashflowID AS cashflow_id, CashflowRef AS cashflow_ref, FundID AS fund_id, FundCode AS fund_code,
  AssetID AS asset_id, AssetCode AS asset_code, DateKey AS cashflow_date_key, CASE WHEN DateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS cashflow_date,
  NoticeDateKey AS notice_date_key, CASE WHEN NoticeDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(NoticeDateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS notice_date, DueDateKey AS due_date_key,
  CASE WHEN DueDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(DueDateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS due_date, Type AS cashflow_type, CashflowCategory AS cashflow_category, Amount AS amount,
  Currency AS currency, FXRateToCHF AS fx_rate_to_chf, AmountCHF AS amount_chf, Quarter AS quarter,
  Status AS status, BatchID AS batch_id, LoadedAt AS loaded_at
FROM cashflows
