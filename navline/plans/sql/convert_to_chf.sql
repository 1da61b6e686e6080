WITH cf AS (SELECT * FROM cashflows QUALIFY row_number() OVER (PARTITION BY CashflowID ORDER BY LoadedAt DESC) = 1),
r AS (SELECT FromCurrency, DateKey, FXRate FROM fx_rates WHERE ToCurrency = 'CHF')
SELECT c.CashflowID AS cashflow_id, c.FundID AS fund_id, c.DateKey AS date_id, upper(trim(c.Currency)) AS currency,
  c.Amount AS amount, r.FXRate AS fx_rate, CAST(round(c.Amount * r.FXRate, 2) AS DECIMAL(38,2)) AS amount_chf_at_rate,
  c.AmountCHF AS amount_chf_supplied, CAST(round(c.Amount * r.FXRate, 2) - c.AmountCHF AS DECIMAL(38,2)) AS difference
FROM cf c LEFT JOIN r ON r.FromCurrency = upper(trim(c.Currency)) AND r.DateKey = c.DateKey
