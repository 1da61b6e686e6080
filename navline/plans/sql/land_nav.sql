SELECT "NAVID", "FundID", "FundCode", "ValuationDate", "ValuationDateKey", "QuarterEnd", "NAV", "Currency", "FXRateToCHF", "NAVCHF", "UnfundedCommitment", "UnfundedCommitmentCHF", "ValuationStatus", "QuarterSequence", "LoadedAt"
FROM nav
WHERE "NAVID" IS NOT NULL AND "FundID" IS NOT NULL AND "FundCode" IS NOT NULL AND "ValuationDate" IS NOT NULL AND "ValuationDateKey" IS NOT NULL AND "NAV" IS NOT NULL AND "Currency" IS NOT NULL AND "FXRateToCHF" IS NOT NULL AND "NAVCHF" IS NOT NULL AND "UnfundedCommitment" IS NOT NULL AND "UnfundedCommitmentCHF" IS NOT NULL AND "LoadedAt" IS NOT NULL AND coalesce(length("FundCode") <= 50, true) AND coalesce(length("QuarterEnd") <= 20, true) AND coalesce(length("Currency") <= 10, true) AND coalesce(length("ValuationStatus") <= 100, true)
