SELECT "InvestorID", "InvestorCode", "InvestorName", "InvestorType", "InvestorChannel", "Region", "Country", "BaseCurrency", "CommitmentBucket", "RelationshipStartYear", "OnboardingOffice", "ESGPreference", "TaxStatus", "InvestorStatus"
FROM investors
WHERE "InvestorID" IS NOT NULL AND "InvestorCode" IS NOT NULL AND "InvestorName" IS NOT NULL AND coalesce(length("InvestorCode") <= 50, true) AND coalesce(length("InvestorName") <= 255, true) AND coalesce(length("InvestorType") <= 100, true) AND coalesce(length("InvestorChannel") <= 100, true) AND coalesce(length("Region") <= 100, true) AND coalesce(length("Country") <= 100, true) AND coalesce(length("BaseCurrency") <= 10, true) AND coalesce(length("CommitmentBucket") <= 100, true) AND coalesce(length("OnboardingOffice") <= 100, true) AND coalesce(length("ESGPreference") <= 100, true) AND coalesce(length("TaxStatus") <= 100, true) AND coalesce(length("InvestorStatus") <= 100, true)
