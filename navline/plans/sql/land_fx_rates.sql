SELECT "FXRateID", "DateKey", "Date", "FromCurrency", "ToCurrency", "FXRateType", "FXRate", "InverseRate", "MonthEndFlag", "QuarterEndFlag", "SourceNote"
FROM fx_rates
WHERE "FXRateID" IS NOT NULL AND "DateKey" IS NOT NULL AND "Date" IS NOT NULL AND "FromCurrency" IS NOT NULL AND "ToCurrency" IS NOT NULL AND "FXRate" IS NOT NULL AND "InverseRate" IS NOT NULL AND "MonthEndFlag" IS NOT NULL AND "QuarterEndFlag" IS NOT NULL AND coalesce(length("FromCurrency") <= 10, true) AND coalesce(length("ToCurrency") <= 10, true) AND coalesce(length("FXRateType") <= 50, true) AND coalesce(length("MonthEndFlag") <= 20, true) AND coalesce(length("QuarterEndFlag") <= 20, true) AND coalesce(length("SourceNote") <= 255, true)
