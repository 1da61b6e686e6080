SELECT 'funds' AS table_name, 'FundID' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FundID" IS NULL) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'FundCode' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FundCode" IS NULL) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'FundName' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FundName" IS NULL) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'VintageYear' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "VintageYear" IS NULL) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'Strategy' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "Strategy" IS NULL) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'BaseCurrency' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "BaseCurrency" IS NULL) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'ReportingCurrency' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "ReportingCurrency" IS NULL) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'FundSize' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FundSize" IS NULL) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'FundSizeFXDateKey' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FundSizeFXDateKey" IS NULL) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'FundSizeFXRateToCHF' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FundSizeFXRateToCHF" IS NULL) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'FundSizeCHFAtFinalClose' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FundSizeCHFAtFinalClose" IS NULL) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'FirstCloseDate' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FirstCloseDate" IS NULL) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'FirstCloseDateKey' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FirstCloseDateKey" IS NULL) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'FinalCloseDate' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FinalCloseDate" IS NULL) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'FinalCloseDateKey' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FinalCloseDateKey" IS NULL) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'InvestmentPeriodYears' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "InvestmentPeriodYears" IS NULL) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'FundLifeYears' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FundLifeYears" IS NULL) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'MgmtFeeRateIP' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "MgmtFeeRateIP" IS NULL) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'MgmtFeeRatePostIP' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "MgmtFeeRatePostIP" IS NULL) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'CarryRate' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "CarryRate" IS NULL) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'PreferredReturnRate' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "PreferredReturnRate" IS NULL) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'FundCode' AS column_name, 'max_length' AS "check", CAST(50 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("FundCode") > 50) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'FundName' AS column_name, 'max_length' AS "check", CAST(255 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("FundName") > 255) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'Strategy' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("Strategy") > 100) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'SubStrategy' AS column_name, 'max_length' AS "check", CAST(255 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("SubStrategy") > 255) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'Geography' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("Geography") > 100) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'SectorFocus' AS column_name, 'max_length' AS "check", CAST(255 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("SectorFocus") > 255) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'BaseCurrency' AS column_name, 'max_length' AS "check", CAST(10 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("BaseCurrency") > 10) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'ReportingCurrency' AS column_name, 'max_length' AS "check", CAST(10 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("ReportingCurrency") > 10) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'CommitmentStyle' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("CommitmentStyle") > 100) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'Manager' AS column_name, 'max_length' AS "check", CAST(255 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("Manager") > 255) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'Domicile' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("Domicile") > 100) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'Status' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("Status") > 100) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'funds' AS table_name, 'ESGArticle' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("ESGArticle") > 100) AS BIGINT) AS violations FROM funds
UNION ALL
SELECT 'investors' AS table_name, 'InvestorID' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "InvestorID" IS NULL) AS BIGINT) AS violations FROM investors
UNION ALL
SELECT 'investors' AS table_name, 'InvestorCode' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "InvestorCode" IS NULL) AS BIGINT) AS violations FROM investors
UNION ALL
SELECT 'investors' AS table_name, 'InvestorName' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "InvestorName" IS NULL) AS BIGINT) AS violations FROM investors
UNION ALL
SELECT 'investors' AS table_name, 'InvestorCode' AS column_name, 'max_length' AS "check", CAST(50 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("InvestorCode") > 50) AS BIGINT) AS violations FROM investors
UNION ALL
SELECT 'investors' AS table_name, 'InvestorName' AS column_name, 'max_length' AS "check", CAST(255 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("InvestorName") > 255) AS BIGINT) AS violations FROM investors
UNION ALL
SELECT 'investors' AS table_name, 'InvestorType' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("InvestorType") > 100) AS BIGINT) AS violations FROM investors
UNION ALL
SELECT 'investors' AS table_name, 'InvestorChannel' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("InvestorChannel") > 100) AS BIGINT) AS violations FROM investors
UNION ALL
SELECT 'investors' AS table_name, 'Region' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("Region") > 100) AS BIGINT) AS violations FROM investors
UNION ALL
SELECT 'investors' AS table_name, 'Country' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("Country") > 100) AS BIGINT) AS violations FROM investors
UNION ALL
SELECT 'investors' AS table_name, 'BaseCurrency' AS column_name, 'max_length' AS "check", CAST(10 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("BaseCurrency") > 10) AS BIGINT) AS violations FROM investors
UNION ALL
SELECT 'investors' AS table_name, 'CommitmentBucket' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("CommitmentBucket") > 100) AS BIGINT) AS violations FROM investors
UNION ALL
SELECT 'investors' AS table_name, 'OnboardingOffice' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("OnboardingOffice") > 100) AS BIGINT) AS violations FROM investors
UNION ALL
SELECT 'investors' AS table_name, 'ESGPreference' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("ESGPreference") > 100) AS BIGINT) AS violations FROM investors
UNION ALL
SELECT 'investors' AS table_name, 'TaxStatus' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("TaxStatus") > 100) AS BIGINT) AS violations FROM investors
UNION ALL
SELECT 'investors' AS table_name, 'InvestorStatus' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("InvestorStatus") > 100) AS BIGINT) AS violations FROM investors
UNION ALL
SELECT 'commitments' AS table_name, 'CommitmentID' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "CommitmentID" IS NULL) AS BIGINT) AS violations FROM commitments
UNION ALL
SELECT 'commitments' AS table_name, 'CommitmentRef' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "CommitmentRef" IS NULL) AS BIGINT) AS violations FROM commitments
UNION ALL
SELECT 'commitments' AS table_name, 'FundID' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FundID" IS NULL) AS BIGINT) AS violations FROM commitments
UNION ALL
SELECT 'commitments' AS table_name, 'FundCode' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FundCode" IS NULL) AS BIGINT) AS violations FROM commitments
UNION ALL
SELECT 'commitments' AS table_name, 'InvestorID' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "InvestorID" IS NULL) AS BIGINT) AS violations FROM commitments
UNION ALL
SELECT 'commitments' AS table_name, 'InvestorCode' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "InvestorCode" IS NULL) AS BIGINT) AS violations FROM commitments
UNION ALL
SELECT 'commitments' AS table_name, 'CommitmentDate' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "CommitmentDate" IS NULL) AS BIGINT) AS violations FROM commitments
UNION ALL
SELECT 'commitments' AS table_name, 'CommitmentDateKey' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "CommitmentDateKey" IS NULL) AS BIGINT) AS violations FROM commitments
UNION ALL
SELECT 'commitments' AS table_name, 'CommitmentAmount' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "CommitmentAmount" IS NULL) AS BIGINT) AS violations FROM commitments
UNION ALL
SELECT 'commitments' AS table_name, 'CommitmentCurrency' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "CommitmentCurrency" IS NULL) AS BIGINT) AS violations FROM commitments
UNION ALL
SELECT 'commitments' AS table_name, 'FXRateToCHF' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FXRateToCHF" IS NULL) AS BIGINT) AS violations FROM commitments
UNION ALL
SELECT 'commitments' AS table_name, 'CommitmentAmountCHF' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "CommitmentAmountCHF" IS NULL) AS BIGINT) AS violations FROM commitments
UNION ALL
SELECT 'commitments' AS table_name, 'CommitmentPctOfFund' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "CommitmentPctOfFund" IS NULL) AS BIGINT) AS violations FROM commitments
UNION ALL
SELECT 'commitments' AS table_name, 'CommitmentRef' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("CommitmentRef") > 100) AS BIGINT) AS violations FROM commitments
UNION ALL
SELECT 'commitments' AS table_name, 'FundCode' AS column_name, 'max_length' AS "check", CAST(50 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("FundCode") > 50) AS BIGINT) AS violations FROM commitments
UNION ALL
SELECT 'commitments' AS table_name, 'InvestorCode' AS column_name, 'max_length' AS "check", CAST(50 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("InvestorCode") > 50) AS BIGINT) AS violations FROM commitments
UNION ALL
SELECT 'commitments' AS table_name, 'CommitmentCurrency' AS column_name, 'max_length' AS "check", CAST(10 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("CommitmentCurrency") > 10) AS BIGINT) AS violations FROM commitments
UNION ALL
SELECT 'commitments' AS table_name, 'ClosingRound' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("ClosingRound") > 100) AS BIGINT) AS violations FROM commitments
UNION ALL
SELECT 'commitments' AS table_name, 'CommitmentStatus' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("CommitmentStatus") > 100) AS BIGINT) AS violations FROM commitments
UNION ALL
SELECT 'commitments' AS table_name, 'SideLetterFlag' AS column_name, 'max_length' AS "check", CAST(20 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("SideLetterFlag") > 20) AS BIGINT) AS violations FROM commitments
UNION ALL
SELECT 'commitments' AS table_name, 'MostFavoredNationFlag' AS column_name, 'max_length' AS "check", CAST(20 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("MostFavoredNationFlag") > 20) AS BIGINT) AS violations FROM commitments
UNION ALL
SELECT 'commitments' AS table_name, 'CoInvestmentRightsFlag' AS column_name, 'max_length' AS "check", CAST(20 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("CoInvestmentRightsFlag") > 20) AS BIGINT) AS violations FROM commitments
UNION ALL
SELECT 'commitments' AS table_name, 'FeeTermsBucket' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("FeeTermsBucket") > 100) AS BIGINT) AS violations FROM commitments
UNION ALL
SELECT 'commitments' AS table_name, 'RecordSource' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("RecordSource") > 100) AS BIGINT) AS violations FROM commitments
UNION ALL
SELECT 'cashflows' AS table_name, 'CashflowID' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "CashflowID" IS NULL) AS BIGINT) AS violations FROM cashflows
UNION ALL
SELECT 'cashflows' AS table_name, 'CashflowRef' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "CashflowRef" IS NULL) AS BIGINT) AS violations FROM cashflows
UNION ALL
SELECT 'cashflows' AS table_name, 'FundID' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FundID" IS NULL) AS BIGINT) AS violations FROM cashflows
UNION ALL
SELECT 'cashflows' AS table_name, 'FundCode' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FundCode" IS NULL) AS BIGINT) AS violations FROM cashflows
UNION ALL
SELECT 'cashflows' AS table_name, 'Date' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "Date" IS NULL) AS BIGINT) AS violations FROM cashflows
UNION ALL
SELECT 'cashflows' AS table_name, 'DateKey' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "DateKey" IS NULL) AS BIGINT) AS violations FROM cashflows
UNION ALL
SELECT 'cashflows' AS table_name, 'NoticeDate' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "NoticeDate" IS NULL) AS BIGINT) AS violations FROM cashflows
UNION ALL
SELECT 'cashflows' AS table_name, 'NoticeDateKey' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "NoticeDateKey" IS NULL) AS BIGINT) AS violations FROM cashflows
UNION ALL
SELECT 'cashflows' AS table_name, 'DueDate' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "DueDate" IS NULL) AS BIGINT) AS violations FROM cashflows
UNION ALL
SELECT 'cashflows' AS table_name, 'DueDateKey' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "DueDateKey" IS NULL) AS BIGINT) AS violations FROM cashflows
UNION ALL
SELECT 'cashflows' AS table_name, 'Type' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "Type" IS NULL) AS BIGINT) AS violations FROM cashflows
UNION ALL
SELECT 'cashflows' AS table_name, 'CashflowCategory' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "CashflowCategory" IS NULL) AS BIGINT) AS violations FROM cashflows
UNION ALL
SELECT 'cashflows' AS table_name, 'Amount' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "Amount" IS NULL) AS BIGINT) AS violations FROM cashflows
UNION ALL
SELECT 'cashflows' AS table_name, 'Currency' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "Currency" IS NULL) AS BIGINT) AS violations FROM cashflows
UNION ALL
SELECT 'cashflows' AS table_name, 'FXRateToCHF' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FXRateToCHF" IS NULL) AS BIGINT) AS violations FROM cashflows
UNION ALL
SELECT 'cashflows' AS table_name, 'AmountCHF' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "AmountCHF" IS NULL) AS BIGINT) AS violations FROM cashflows
UNION ALL
SELECT 'cashflows' AS table_name, 'LoadedAt' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "LoadedAt" IS NULL) AS BIGINT) AS violations FROM cashflows
UNION ALL
SELECT 'cashflows' AS table_name, 'CashflowRef' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("CashflowRef") > 100) AS BIGINT) AS violations FROM cashflows
UNION ALL
SELECT 'cashflows' AS table_name, 'FundCode' AS column_name, 'max_length' AS "check", CAST(50 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("FundCode") > 50) AS BIGINT) AS violations FROM cashflows
UNION ALL
SELECT 'cashflows' AS table_name, 'AssetCode' AS column_name, 'max_length' AS "check", CAST(50 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("AssetCode") > 50) AS BIGINT) AS violations FROM cashflows
UNION ALL
SELECT 'cashflows' AS table_name, 'Type' AS column_name, 'max_length' AS "check", CAST(50 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("Type") > 50) AS BIGINT) AS violations FROM cashflows
UNION ALL
SELECT 'cashflows' AS table_name, 'CashflowCategory' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("CashflowCategory") > 100) AS BIGINT) AS violations FROM cashflows
UNION ALL
SELECT 'cashflows' AS table_name, 'Currency' AS column_name, 'max_length' AS "check", CAST(10 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("Currency") > 10) AS BIGINT) AS violations FROM cashflows
UNION ALL
SELECT 'cashflows' AS table_name, 'Quarter' AS column_name, 'max_length' AS "check", CAST(20 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("Quarter") > 20) AS BIGINT) AS violations FROM cashflows
UNION ALL
SELECT 'cashflows' AS table_name, 'Status' AS column_name, 'max_length' AS "check", CAST(50 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("Status") > 50) AS BIGINT) AS violations FROM cashflows
UNION ALL
SELECT 'cashflows' AS table_name, 'BatchID' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("BatchID") > 100) AS BIGINT) AS violations FROM cashflows
UNION ALL
SELECT 'investor_cashflows' AS table_name, 'InvestorCashflowID' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "InvestorCashflowID" IS NULL) AS BIGINT) AS violations FROM investor_cashflows
UNION ALL
SELECT 'investor_cashflows' AS table_name, 'InvestorCashflowRef' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "InvestorCashflowRef" IS NULL) AS BIGINT) AS violations FROM investor_cashflows
UNION ALL
SELECT 'investor_cashflows' AS table_name, 'CashflowID' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "CashflowID" IS NULL) AS BIGINT) AS violations FROM investor_cashflows
UNION ALL
SELECT 'investor_cashflows' AS table_name, 'CashflowRef' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "CashflowRef" IS NULL) AS BIGINT) AS violations FROM investor_cashflows
UNION ALL
SELECT 'investor_cashflows' AS table_name, 'FundID' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FundID" IS NULL) AS BIGINT) AS violations FROM investor_cashflows
UNION ALL
SELECT 'investor_cashflows' AS table_name, 'FundCode' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FundCode" IS NULL) AS BIGINT) AS violations FROM investor_cashflows
UNION ALL
SELECT 'investor_cashflows' AS table_name, 'InvestorID' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "InvestorID" IS NULL) AS BIGINT) AS violations FROM investor_cashflows
UNION ALL
SELECT 'investor_cashflows' AS table_name, 'InvestorCode' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "InvestorCode" IS NULL) AS BIGINT) AS violations FROM investor_cashflows
UNION ALL
SELECT 'investor_cashflows' AS table_name, 'Date' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "Date" IS NULL) AS BIGINT) AS violations FROM investor_cashflows
UNION ALL
SELECT 'investor_cashflows' AS table_name, 'DateKey' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "DateKey" IS NULL) AS BIGINT) AS violations FROM investor_cashflows
UNION ALL
SELECT 'investor_cashflows' AS table_name, 'Type' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "Type" IS NULL) AS BIGINT) AS violations FROM investor_cashflows
UNION ALL
SELECT 'investor_cashflows' AS table_name, 'CashflowCategory' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "CashflowCategory" IS NULL) AS BIGINT) AS violations FROM investor_cashflows
UNION ALL
SELECT 'investor_cashflows' AS table_name, 'Amount' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "Amount" IS NULL) AS BIGINT) AS violations FROM investor_cashflows
UNION ALL
SELECT 'investor_cashflows' AS table_name, 'Currency' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "Currency" IS NULL) AS BIGINT) AS violations FROM investor_cashflows
UNION ALL
SELECT 'investor_cashflows' AS table_name, 'FXRateToCHF' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FXRateToCHF" IS NULL) AS BIGINT) AS violations FROM investor_cashflows
UNION ALL
SELECT 'investor_cashflows' AS table_name, 'AmountCHF' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "AmountCHF" IS NULL) AS BIGINT) AS violations FROM investor_cashflows
UNION ALL
SELECT 'investor_cashflows' AS table_name, 'CommitmentSharePct' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "CommitmentSharePct" IS NULL) AS BIGINT) AS violations FROM investor_cashflows
UNION ALL
SELECT 'investor_cashflows' AS table_name, 'InvestorCashflowRef' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("InvestorCashflowRef") > 100) AS BIGINT) AS violations FROM investor_cashflows
UNION ALL
SELECT 'investor_cashflows' AS table_name, 'CashflowRef' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("CashflowRef") > 100) AS BIGINT) AS violations FROM investor_cashflows
UNION ALL
SELECT 'investor_cashflows' AS table_name, 'FundCode' AS column_name, 'max_length' AS "check", CAST(50 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("FundCode") > 50) AS BIGINT) AS violations FROM investor_cashflows
UNION ALL
SELECT 'investor_cashflows' AS table_name, 'InvestorCode' AS column_name, 'max_length' AS "check", CAST(50 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("InvestorCode") > 50) AS BIGINT) AS violations FROM investor_cashflows
UNION ALL
SELECT 'investor_cashflows' AS table_name, 'Type' AS column_name, 'max_length' AS "check", CAST(50 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("Type") > 50) AS BIGINT) AS violations FROM investor_cashflows
UNION ALL
SELECT 'investor_cashflows' AS table_name, 'CashflowCategory' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("CashflowCategory") > 100) AS BIGINT) AS violations FROM investor_cashflows
UNION ALL
SELECT 'investor_cashflows' AS table_name, 'Currency' AS column_name, 'max_length' AS "check", CAST(10 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("Currency") > 10) AS BIGINT) AS violations FROM investor_cashflows
UNION ALL
SELECT 'investor_cashflows' AS table_name, 'Status' AS column_name, 'max_length' AS "check", CAST(50 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("Status") > 50) AS BIGINT) AS violations FROM investor_cashflows
UNION ALL
SELECT 'investor_cashflows' AS table_name, 'AllocationMethod' AS column_name, 'max_length' AS "check", CAST(255 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("AllocationMethod") > 255) AS BIGINT) AS violations FROM investor_cashflows
UNION ALL
SELECT 'nav' AS table_name, 'NAVID' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "NAVID" IS NULL) AS BIGINT) AS violations FROM nav
UNION ALL
SELECT 'nav' AS table_name, 'FundID' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FundID" IS NULL) AS BIGINT) AS violations FROM nav
UNION ALL
SELECT 'nav' AS table_name, 'FundCode' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FundCode" IS NULL) AS BIGINT) AS violations FROM nav
UNION ALL
SELECT 'nav' AS table_name, 'ValuationDate' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "ValuationDate" IS NULL) AS BIGINT) AS violations FROM nav
UNION ALL
SELECT 'nav' AS table_name, 'ValuationDateKey' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "ValuationDateKey" IS NULL) AS BIGINT) AS violations FROM nav
UNION ALL
SELECT 'nav' AS table_name, 'NAV' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "NAV" IS NULL) AS BIGINT) AS violations FROM nav
UNION ALL
SELECT 'nav' AS table_name, 'Currency' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "Currency" IS NULL) AS BIGINT) AS violations FROM nav
UNION ALL
SELECT 'nav' AS table_name, 'FXRateToCHF' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FXRateToCHF" IS NULL) AS BIGINT) AS violations FROM nav
UNION ALL
SELECT 'nav' AS table_name, 'NAVCHF' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "NAVCHF" IS NULL) AS BIGINT) AS violations FROM nav
UNION ALL
SELECT 'nav' AS table_name, 'UnfundedCommitment' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "UnfundedCommitment" IS NULL) AS BIGINT) AS violations FROM nav
UNION ALL
SELECT 'nav' AS table_name, 'UnfundedCommitmentCHF' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "UnfundedCommitmentCHF" IS NULL) AS BIGINT) AS violations FROM nav
UNION ALL
SELECT 'nav' AS table_name, 'LoadedAt' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "LoadedAt" IS NULL) AS BIGINT) AS violations FROM nav
UNION ALL
SELECT 'nav' AS table_name, 'FundCode' AS column_name, 'max_length' AS "check", CAST(50 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("FundCode") > 50) AS BIGINT) AS violations FROM nav
UNION ALL
SELECT 'nav' AS table_name, 'QuarterEnd' AS column_name, 'max_length' AS "check", CAST(20 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("QuarterEnd") > 20) AS BIGINT) AS violations FROM nav
UNION ALL
SELECT 'nav' AS table_name, 'Currency' AS column_name, 'max_length' AS "check", CAST(10 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("Currency") > 10) AS BIGINT) AS violations FROM nav
UNION ALL
SELECT 'nav' AS table_name, 'ValuationStatus' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("ValuationStatus") > 100) AS BIGINT) AS violations FROM nav
UNION ALL
SELECT 'assets' AS table_name, 'AssetID' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "AssetID" IS NULL) AS BIGINT) AS violations FROM assets
UNION ALL
SELECT 'assets' AS table_name, 'AssetCode' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "AssetCode" IS NULL) AS BIGINT) AS violations FROM assets
UNION ALL
SELECT 'assets' AS table_name, 'FundID' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FundID" IS NULL) AS BIGINT) AS violations FROM assets
UNION ALL
SELECT 'assets' AS table_name, 'FundCode' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FundCode" IS NULL) AS BIGINT) AS violations FROM assets
UNION ALL
SELECT 'assets' AS table_name, 'AssetName' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "AssetName" IS NULL) AS BIGINT) AS violations FROM assets
UNION ALL
SELECT 'assets' AS table_name, 'Currency' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "Currency" IS NULL) AS BIGINT) AS violations FROM assets
UNION ALL
SELECT 'assets' AS table_name, 'EntryDate' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "EntryDate" IS NULL) AS BIGINT) AS violations FROM assets
UNION ALL
SELECT 'assets' AS table_name, 'EntryDateKey' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "EntryDateKey" IS NULL) AS BIGINT) AS violations FROM assets
UNION ALL
SELECT 'assets' AS table_name, 'EntryFXRateToCHF' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "EntryFXRateToCHF" IS NULL) AS BIGINT) AS violations FROM assets
UNION ALL
SELECT 'assets' AS table_name, 'EntryCost' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "EntryCost" IS NULL) AS BIGINT) AS violations FROM assets
UNION ALL
SELECT 'assets' AS table_name, 'EntryCostCHF' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "EntryCostCHF" IS NULL) AS BIGINT) AS violations FROM assets
UNION ALL
SELECT 'assets' AS table_name, 'AssetCode' AS column_name, 'max_length' AS "check", CAST(50 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("AssetCode") > 50) AS BIGINT) AS violations FROM assets
UNION ALL
SELECT 'assets' AS table_name, 'FundCode' AS column_name, 'max_length' AS "check", CAST(50 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("FundCode") > 50) AS BIGINT) AS violations FROM assets
UNION ALL
SELECT 'assets' AS table_name, 'AssetName' AS column_name, 'max_length' AS "check", CAST(255 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("AssetName") > 255) AS BIGINT) AS violations FROM assets
UNION ALL
SELECT 'assets' AS table_name, 'AssetType' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("AssetType") > 100) AS BIGINT) AS violations FROM assets
UNION ALL
SELECT 'assets' AS table_name, 'InvestmentType' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("InvestmentType") > 100) AS BIGINT) AS violations FROM assets
UNION ALL
SELECT 'assets' AS table_name, 'Sector' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("Sector") > 100) AS BIGINT) AS violations FROM assets
UNION ALL
SELECT 'assets' AS table_name, 'SubSector' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("SubSector") > 100) AS BIGINT) AS violations FROM assets
UNION ALL
SELECT 'assets' AS table_name, 'Region' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("Region") > 100) AS BIGINT) AS violations FROM assets
UNION ALL
SELECT 'assets' AS table_name, 'Country' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("Country") > 100) AS BIGINT) AS violations FROM assets
UNION ALL
SELECT 'assets' AS table_name, 'Currency' AS column_name, 'max_length' AS "check", CAST(10 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("Currency") > 10) AS BIGINT) AS violations FROM assets
UNION ALL
SELECT 'assets' AS table_name, 'RealizationStatus' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("RealizationStatus") > 100) AS BIGINT) AS violations FROM assets
UNION ALL
SELECT 'assets' AS table_name, 'ESGTheme' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("ESGTheme") > 100) AS BIGINT) AS violations FROM assets
UNION ALL
SELECT 'assets' AS table_name, 'SponsorType' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("SponsorType") > 100) AS BIGINT) AS violations FROM assets
UNION ALL
SELECT 'asset_snapshots' AS table_name, 'AssetSnapshotID' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "AssetSnapshotID" IS NULL) AS BIGINT) AS violations FROM asset_snapshots
UNION ALL
SELECT 'asset_snapshots' AS table_name, 'AssetID' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "AssetID" IS NULL) AS BIGINT) AS violations FROM asset_snapshots
UNION ALL
SELECT 'asset_snapshots' AS table_name, 'AssetCode' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "AssetCode" IS NULL) AS BIGINT) AS violations FROM asset_snapshots
UNION ALL
SELECT 'asset_snapshots' AS table_name, 'FundID' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FundID" IS NULL) AS BIGINT) AS violations FROM asset_snapshots
UNION ALL
SELECT 'asset_snapshots' AS table_name, 'FundCode' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FundCode" IS NULL) AS BIGINT) AS violations FROM asset_snapshots
UNION ALL
SELECT 'asset_snapshots' AS table_name, 'ValuationDate' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "ValuationDate" IS NULL) AS BIGINT) AS violations FROM asset_snapshots
UNION ALL
SELECT 'asset_snapshots' AS table_name, 'ValuationDateKey' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "ValuationDateKey" IS NULL) AS BIGINT) AS violations FROM asset_snapshots
UNION ALL
SELECT 'asset_snapshots' AS table_name, 'CumulativeInvested' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "CumulativeInvested" IS NULL) AS BIGINT) AS violations FROM asset_snapshots
UNION ALL
SELECT 'asset_snapshots' AS table_name, 'CumulativeInvestedCHF' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "CumulativeInvestedCHF" IS NULL) AS BIGINT) AS violations FROM asset_snapshots
UNION ALL
SELECT 'asset_snapshots' AS table_name, 'CumulativeProceeds' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "CumulativeProceeds" IS NULL) AS BIGINT) AS violations FROM asset_snapshots
UNION ALL
SELECT 'asset_snapshots' AS table_name, 'CumulativeProceedsCHF' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "CumulativeProceedsCHF" IS NULL) AS BIGINT) AS violations FROM asset_snapshots
UNION ALL
SELECT 'asset_snapshots' AS table_name, 'FairValue' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FairValue" IS NULL) AS BIGINT) AS violations FROM asset_snapshots
UNION ALL
SELECT 'asset_snapshots' AS table_name, 'FairValueCHF' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FairValueCHF" IS NULL) AS BIGINT) AS violations FROM asset_snapshots
UNION ALL
SELECT 'asset_snapshots' AS table_name, 'Currency' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "Currency" IS NULL) AS BIGINT) AS violations FROM asset_snapshots
UNION ALL
SELECT 'asset_snapshots' AS table_name, 'FXRateToCHF' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FXRateToCHF" IS NULL) AS BIGINT) AS violations FROM asset_snapshots
UNION ALL
SELECT 'asset_snapshots' AS table_name, 'AssetCode' AS column_name, 'max_length' AS "check", CAST(50 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("AssetCode") > 50) AS BIGINT) AS violations FROM asset_snapshots
UNION ALL
SELECT 'asset_snapshots' AS table_name, 'FundCode' AS column_name, 'max_length' AS "check", CAST(50 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("FundCode") > 50) AS BIGINT) AS violations FROM asset_snapshots
UNION ALL
SELECT 'asset_snapshots' AS table_name, 'QuarterEnd' AS column_name, 'max_length' AS "check", CAST(20 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("QuarterEnd") > 20) AS BIGINT) AS violations FROM asset_snapshots
UNION ALL
SELECT 'asset_snapshots' AS table_name, 'AssetStatus' AS column_name, 'max_length' AS "check", CAST(100 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("AssetStatus") > 100) AS BIGINT) AS violations FROM asset_snapshots
UNION ALL
SELECT 'asset_snapshots' AS table_name, 'Currency' AS column_name, 'max_length' AS "check", CAST(10 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("Currency") > 10) AS BIGINT) AS violations FROM asset_snapshots
UNION ALL
SELECT 'fx_rates' AS table_name, 'FXRateID' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FXRateID" IS NULL) AS BIGINT) AS violations FROM fx_rates
UNION ALL
SELECT 'fx_rates' AS table_name, 'DateKey' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "DateKey" IS NULL) AS BIGINT) AS violations FROM fx_rates
UNION ALL
SELECT 'fx_rates' AS table_name, 'Date' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "Date" IS NULL) AS BIGINT) AS violations FROM fx_rates
UNION ALL
SELECT 'fx_rates' AS table_name, 'FromCurrency' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FromCurrency" IS NULL) AS BIGINT) AS violations FROM fx_rates
UNION ALL
SELECT 'fx_rates' AS table_name, 'ToCurrency' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "ToCurrency" IS NULL) AS BIGINT) AS violations FROM fx_rates
UNION ALL
SELECT 'fx_rates' AS table_name, 'FXRate' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "FXRate" IS NULL) AS BIGINT) AS violations FROM fx_rates
UNION ALL
SELECT 'fx_rates' AS table_name, 'InverseRate' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "InverseRate" IS NULL) AS BIGINT) AS violations FROM fx_rates
UNION ALL
SELECT 'fx_rates' AS table_name, 'MonthEndFlag' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "MonthEndFlag" IS NULL) AS BIGINT) AS violations FROM fx_rates
UNION ALL
SELECT 'fx_rates' AS table_name, 'QuarterEndFlag' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "QuarterEndFlag" IS NULL) AS BIGINT) AS violations FROM fx_rates
UNION ALL
SELECT 'fx_rates' AS table_name, 'FromCurrency' AS column_name, 'max_length' AS "check", CAST(10 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("FromCurrency") > 10) AS BIGINT) AS violations FROM fx_rates
UNION ALL
SELECT 'fx_rates' AS table_name, 'ToCurrency' AS column_name, 'max_length' AS "check", CAST(10 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("ToCurrency") > 10) AS BIGINT) AS violations FROM fx_rates
UNION ALL
SELECT 'fx_rates' AS table_name, 'FXRateType' AS column_name, 'max_length' AS "check", CAST(50 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("FXRateType") > 50) AS BIGINT) AS violations FROM fx_rates
UNION ALL
SELECT 'fx_rates' AS table_name, 'MonthEndFlag' AS column_name, 'max_length' AS "check", CAST(20 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("MonthEndFlag") > 20) AS BIGINT) AS violations FROM fx_rates
UNION ALL
SELECT 'fx_rates' AS table_name, 'QuarterEndFlag' AS column_name, 'max_length' AS "check", CAST(20 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("QuarterEndFlag") > 20) AS BIGINT) AS violations FROM fx_rates
UNION ALL
SELECT 'fx_rates' AS table_name, 'SourceNote' AS column_name, 'max_length' AS "check", CAST(255 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("SourceNote") > 255) AS BIGINT) AS violations FROM fx_rates
UNION ALL
SELECT 'date_dim' AS table_name, 'DateKey' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "DateKey" IS NULL) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'Date' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "Date" IS NULL) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'DayNumber' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "DayNumber" IS NULL) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'DayName' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "DayName" IS NULL) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'DayOfWeekISO' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "DayOfWeekISO" IS NULL) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'WeekOfYear' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "WeekOfYear" IS NULL) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'Month' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "Month" IS NULL) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'MonthName' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "MonthName" IS NULL) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'MonthShort' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "MonthShort" IS NULL) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'Quarter' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "Quarter" IS NULL) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'QuarterNum' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "QuarterNum" IS NULL) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'Year' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "Year" IS NULL) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'YearQuarter' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "YearQuarter" IS NULL) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'YearMonth' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "YearMonth" IS NULL) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'MonthStartFlag' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "MonthStartFlag" IS NULL) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'MonthEndFlag' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "MonthEndFlag" IS NULL) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'QuarterStartFlag' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "QuarterStartFlag" IS NULL) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'QuarterEndFlag' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "QuarterEndFlag" IS NULL) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'YearStartFlag' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "YearStartFlag" IS NULL) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'YearEndFlag' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "YearEndFlag" IS NULL) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'IsWeekendFlag' AS column_name, 'not_null' AS "check", CAST(NULL AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE "IsWeekendFlag" IS NULL) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'DayName' AS column_name, 'max_length' AS "check", CAST(20 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("DayName") > 20) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'MonthName' AS column_name, 'max_length' AS "check", CAST(20 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("MonthName") > 20) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'MonthShort' AS column_name, 'max_length' AS "check", CAST(10 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("MonthShort") > 10) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'Quarter' AS column_name, 'max_length' AS "check", CAST(20 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("Quarter") > 20) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'YearQuarter' AS column_name, 'max_length' AS "check", CAST(20 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("YearQuarter") > 20) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'YearMonth' AS column_name, 'max_length' AS "check", CAST(20 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("YearMonth") > 20) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'MonthStartFlag' AS column_name, 'max_length' AS "check", CAST(20 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("MonthStartFlag") > 20) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'MonthEndFlag' AS column_name, 'max_length' AS "check", CAST(20 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("MonthEndFlag") > 20) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'QuarterStartFlag' AS column_name, 'max_length' AS "check", CAST(20 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("QuarterStartFlag") > 20) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'QuarterEndFlag' AS column_name, 'max_length' AS "check", CAST(20 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("QuarterEndFlag") > 20) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'YearStartFlag' AS column_name, 'max_length' AS "check", CAST(20 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("YearStartFlag") > 20) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'YearEndFlag' AS column_name, 'max_length' AS "check", CAST(20 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("YearEndFlag") > 20) AS BIGINT) AS violations FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'IsWeekendFlag' AS column_name, 'max_length' AS "check", CAST(20 AS INTEGER) AS max_length, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT(*) FILTER (WHERE length("IsWeekendFlag") > 20) AS BIGINT) AS violations FROM date_dim
