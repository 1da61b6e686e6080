SELECT "AssetSnapshotID", "AssetID", "AssetCode", "FundID", "FundCode", "ValuationDate", "ValuationDateKey", "QuarterEnd", "AssetStatus", "CumulativeInvested", "CumulativeInvestedCHF", "CumulativeProceeds", "CumulativeProceedsCHF", "FairValue", "FairValueCHF", "Currency", "FXRateToCHF", "GrossMOIC"
FROM asset_snapshots
WHERE "AssetSnapshotID" IS NOT NULL AND "AssetID" IS NOT NULL AND "AssetCode" IS NOT NULL AND "FundID" IS NOT NULL AND "FundCode" IS NOT NULL AND "ValuationDate" IS NOT NULL AND "ValuationDateKey" IS NOT NULL AND "CumulativeInvested" IS NOT NULL AND "CumulativeInvestedCHF" IS NOT NULL AND "CumulativeProceeds" IS NOT NULL AND "CumulativeProceedsCHF" IS NOT NULL AND "FairValue" IS NOT NULL AND "FairValueCHF" IS NOT NULL AND "Currency" IS NOT NULL AND "FXRateToCHF" IS NOT NULL AND coalesce(length("AssetCode") <= 50, true) AND coalesce(length("FundCode") <= 50, true) AND coalesce(length("QuarterEnd") <= 20, true) AND coalesce(length("AssetStatus") <= 100, true) AND coalesce(length("Currency") <= 10, true)
