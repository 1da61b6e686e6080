SELECT "AssetID", "AssetCode", "FundID", "FundCode", "AssetName", "AssetType", "InvestmentType", "Sector", "SubSector", "Region", "Country", "Currency", "EntryDate", "EntryDateKey", "EntryFXRateToCHF", "EntryCost", "EntryCostCHF", "ReservedFollowOn", "ExitDate", "ExitDateKey", "RealizationStatus", "GrossMOICTarget2025", "ESGTheme", "SponsorType"
FROM assets
WHERE "AssetID" IS NOT NULL AND "AssetCode" IS NOT NULL AND "FundID" IS NOT NULL AND "FundCode" IS NOT NULL AND "AssetName" IS NOT NULL AND "Currency" IS NOT NULL AND "EntryDate" IS NOT NULL AND "EntryDateKey" IS NOT NULL AND "EntryFXRateToCHF" IS NOT NULL AND "EntryCost" IS NOT NULL AND "EntryCostCHF" IS NOT NULL AND coalesce(length("AssetCode") <= 50, true) AND coalesce(length("FundCode") <= 50, true) AND coalesce(length("AssetName") <= 255, true) AND coalesce(length("AssetType") <= 100, true) AND coalesce(length("InvestmentType") <= 100, true) AND coalesce(length("Sector") <= 100, true) AND coalesce(length("SubSector") <= 100, true) AND coalesce(length("Region") <= 100, true) AND coalesce(length("Country") <= 100, true) AND coalesce(length("Currency") <= 10, true) AND coalesce(length("RealizationStatus") <= 100, true) AND coalesce(length("ESGTheme") <= 100, true) AND coalesce(length("SponsorType") <= 100, true)
