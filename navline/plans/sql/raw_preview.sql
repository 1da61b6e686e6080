SELECT * FROM cashflows ORDER BY CashflowID ASC NULLS FIRST, LoadedAt ASC NULLS FIRST LIMIT 10
