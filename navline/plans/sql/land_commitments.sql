SELECT "CommitmentID", "CommitmentRef", "FundID", "FundCode", "InvestorID", "InvestorCode", "CommitmentDate", "CommitmentDateKey", "CommitmentAmount", "CommitmentCurrency", "FXRateToCHF", "CommitmentAmountCHF", "CommitmentPctOfFund", "ClosingRound", "CommitmentStatus", "SideLetterFlag", "MostFavoredNationFlag", "CoInvestmentRightsFlag", "FeeTermsBucket", "RecordSource"
FROM commitments
WHERE "CommitmentID" IS NOT NULL AND "CommitmentRef" IS NOT NULL AND "FundID" IS NOT NULL AND "FundCode" IS NOT NULL AND "InvestorID" IS NOT NULL AND "InvestorCode" IS NOT NULL AND "CommitmentDate" IS NOT NULL AND "CommitmentDateKey" IS NOT NULL AND "CommitmentAmount" IS NOT NULL AND "CommitmentCurrency" IS NOT NULL AND "FXRateToCHF" IS NOT NULL AND "CommitmentAmountCHF" IS NOT NULL AND "CommitmentPctOfFund" IS NOT NULL AND coalesce(length("CommitmentRef") <= 100, true) AND coalesce(length("FundCode") <= 50, true) AND coalesce(length("InvestorCode") <= 50, true) AND coalesce(length("CommitmentCurrency") <= 10, true) AND coalesce(length("ClosingRound") <= 100, true) AND coalesce(length("CommitmentStatus") <= 100, true) AND coalesce(length("SideLetterFlag") <= 20, true) AND coalesce(length("MostFavoredNationFlag") <= 20, true) AND coalesce(length("CoInvestmentRightsFlag") <= 20, true) AND coalesce(length("FeeTermsBucket") <= 100, true) AND coalesce(length("RecordSource") <= 100, true)
