SELECT * FROM investor_cashflows ORDER BY InvestorCashflowID LIMIT 10
