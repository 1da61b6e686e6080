SELECT "CashflowID", "CashflowRef", "FundID", "FundCode", "AssetID", "AssetCode", "Date", "DateKey", "NoticeDate", "NoticeDateKey", "DueDate", "DueDateKey", "Type", "CashflowCategory", "Amount", "Currency", "FXRateToCHF", "AmountCHF", "Quarter", "Status", "BatchID", "LoadedAt"
FROM cashflows
WHERE "CashflowID" IS NOT NULL AND "CashflowRef" IS NOT NULL AND "FundID" IS NOT NULL AND "FundCode" IS NOT NULL AND "Date" IS NOT NULL AND "DateKey" IS NOT NULL AND "NoticeDate" IS NOT NULL AND "NoticeDateKey" IS NOT NULL AND "DueDate" IS NOT NULL AND "DueDateKey" IS NOT NULL AND "Type" IS NOT NULL AND "CashflowCategory" IS NOT NULL AND "Amount" IS NOT NULL AND "Currency" IS NOT NULL AND "FXRateToCHF" IS NOT NULL AND "AmountCHF" IS NOT NULL AND "LoadedAt" IS NOT NULL AND coalesce(length("CashflowRef") <= 100, true) AND coalesce(length("FundCode") <= 50, true) AND coalesce(length("AssetCode") <= 50, true) AND coalesce(length("Type") <= 50, true) AND coalesce(length("CashflowCategory") <= 100, true) AND coalesce(length("Currency") <= 10, true) AND coalesce(length("Quarter") <= 20, true) AND coalesce(length("Status") <= 50, true) AND coalesce(length("BatchID") <= 100, true)
