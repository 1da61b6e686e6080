SELECT "InvestorCashflowID", "InvestorCashflowRef", "CashflowID", "CashflowRef", "FundID", "FundCode", "InvestorID", "InvestorCode", "Date", "DateKey", "Type", "CashflowCategory", "Amount", "Currency", "FXRateToCHF", "AmountCHF", "CommitmentSharePct", "Status", "AllocationMethod"
FROM investor_cashflows
WHERE "InvestorCashflowID" IS NOT NULL AND "InvestorCashflowRef" IS NOT NULL AND "CashflowID" IS NOT NULL AND "CashflowRef" IS NOT NULL AND "FundID" IS NOT NULL AND "FundCode" IS NOT NULL AND "InvestorID" IS NOT NULL AND "InvestorCode" IS NOT NULL AND "Date" IS NOT NULL AND "DateKey" IS NOT NULL AND "Type" IS NOT NULL AND "CashflowCategory" IS NOT NULL AND "Amount" IS NOT NULL AND "Currency" IS NOT NULL AND "FXRateToCHF" IS NOT NULL AND "AmountCHF" IS NOT NULL AND "CommitmentSharePct" IS NOT NULL AND coalesce(length("InvestorCashflowRef") <= 100, true) AND coalesce(length("CashflowRef") <= 100, true) AND coalesce(length("FundCode") <= 50, true) AND coalesce(length("InvestorCode") <= 50, true) AND coalesce(length("Type") <= 50, true) AND coalesce(length("CashflowCategory") <= 100, true) AND coalesce(length("Currency") <= 10, true) AND coalesce(length("Status") <= 50, true) AND coalesce(length("AllocationMethod") <= 255, true)
