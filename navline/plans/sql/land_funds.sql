SELECT "FundID", "FundCode", "FundName", "VintageYear", "Strategy", "SubStrategy", "Geography", "SectorFocus", "BaseCurrency", "ReportingCurrency", "FundSize", "FundSizeFXDateKey", "FundSizeFXRateToCHF", "FundSizeCHFAtFinalClose", "FirstCloseDate", "FirstCloseDateKey", "FinalCloseDate", "FinalCloseDateKey", "InvestmentPeriodYears", "FundLifeYears", "MgmtFeeRateIP", "MgmtFeeRatePostIP", "CarryRate", "PreferredReturnRate", "CommitmentStyle", "Manager", "Domicile", "Status", "ESGArticle"
FROM funds
WHERE "FundID" IS NOT NULL AND "FundCode" IS NOT NULL AND "FundName" IS NOT NULL AND "VintageYear" IS NOT NULL AND "Strategy" IS NOT NULL AND "BaseCurrency" IS NOT NULL AND "ReportingCurrency" IS NOT NULL AND "FundSize" IS NOT NULL AND "FundSizeFXDateKey" IS NOT NULL AND "FundSizeFXRateToCHF" IS NOT NULL AND "FundSizeCHFAtFinalClose" IS NOT NULL AND "FirstCloseDate" IS NOT NULL AND "FirstCloseDateKey" IS NOT NULL AND "FinalCloseDate" IS NOT NULL AND "FinalCloseDateKey" IS NOT NULL AND "InvestmentPeriodYears" IS NOT NULL AND "FundLifeYears" IS NOT NULL AND "MgmtFeeRateIP" IS NOT NULL AND "MgmtFeeRatePostIP" IS NOT NULL AND "CarryRate" IS NOT NULL AND "PreferredReturnRate" IS NOT NULL AND coalesce(length("FundCode") <= 50, true) AND coalesce(length("FundName") <= 255, true) AND coalesce(length("Strategy") <= 100, true) AND coalesce(length("SubStrategy") <= 255, true) AND coalesce(length("Geography") <= 100, true) AND coalesce(length("SectorFocus") <= 255, true) AND coalesce(length("BaseCurrency") <= 10, true) AND coalesce(length("ReportingCurrency") <= 10, true) AND coalesce(length("CommitmentStyle") <= 100, true) AND coalesce(length("Manager") <= 255, true) AND coalesce(length("Domicile") <= 100, true) AND coalesce(length("Status") <= 100, true) AND coalesce(length("ESGArticle") <= 100, true)
