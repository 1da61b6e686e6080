WITH late AS (SELECT * FROM cashflows QUALIFY row_number() OVER (PARTITION BY CashflowID ORDER BY LoadedAt DESC) = 1),
early AS (SELECT * FROM cashflows WHERE LoadedAt < TIMESTAMP '2025-01-01' QUALIFY row_number() OVER (PARTITION BY CashflowID ORDER BY LoadedAt DESC) = 1),
both_landings AS (SELECT l.CashflowID, e.CashflowID AS before_id, l.FundID, e.AmountCHF AS amount_before, l.AmountCHF AS amount_after, concat_ws(',',
    CASE WHEN l.CashflowRef IS DISTINCT FROM e.CashflowRef THEN 'CashflowRef' END,
    CASE WHEN l.FundID IS DISTINCT FROM e.FundID THEN 'FundID' END,
    CASE WHEN l.FundCode IS DISTINCT FROM e.FundCode THEN 'FundCode' END,
    CASE WHEN l.AssetID IS DISTINCT FROM e.AssetID THEN 'AssetID' END,
    CASE WHEN l.AssetCode IS DISTINCT FROM e.AssetCode THEN 'AssetCode' END,
    CASE WHEN l.Date IS DISTINCT FROM e.Date THEN 'Date' END,
    CASE WHEN l.DateKey IS DISTINCT FROM e.DateKey THEN 'DateKey' END,
    CASE WHEN l.NoticeDate IS DISTINCT FROM e.NoticeDate THEN 'NoticeDate' END,
    CASE WHEN l.NoticeDateKey IS DISTINCT FROM e.NoticeDateKey THEN 'NoticeDateKey' END,
    CASE WHEN l.DueDate IS DISTINCT FROM e.DueDate THEN 'DueDate' END,
    CASE WHEN l.DueDateKey IS DISTINCT FROM e.DueDateKey THEN 'DueDateKey' END,
    CASE WHEN l.Type IS DISTINCT FROM e.Type THEN 'Type' END,
    CASE WHEN l.CashflowCategory IS DISTINCT FROM e.CashflowCategory THEN 'CashflowCategory' END,
    CASE WHEN l.Amount IS DISTINCT FROM e.Amount THEN 'Amount' END,
    CASE WHEN l.Currency IS DISTINCT FROM e.Currency THEN 'Currency' END,
    CASE WHEN l.FXRateToCHF IS DISTINCT FROM e.FXRateToCHF THEN 'FXRateToCHF' END,
    CASE WHEN l.AmountCHF IS DISTINCT FROM e.AmountCHF THEN 'AmountCHF' END,
    CASE WHEN l.Quarter IS DISTINCT FROM e.Quarter THEN 'Quarter' END,
    CASE WHEN l.Status IS DISTINCT FROM e.Status THEN 'Status' END) AS names
  FROM late l LEFT JOIN early e ON e.CashflowID = l.CashflowID)
SELECT CashflowID AS cashflow_id, CASE WHEN before_id IS NULL THEN 'added' ELSE 'changed' END AS change, CASE WHEN before_id IS NOT NULL THEN names END AS changed_columns,
  FundID AS fund_id, amount_before AS amount_chf_before, amount_after AS amount_chf_after
FROM both_landings WHERE before_id IS NULL OR names <> ''
