WITH iv AS (SELECT * FROM investors QUALIFY row_number() OVER (PARTITION BY InvestorID ORDER BY InvestorID) = 1)
SELECT InvestorID AS investor_id, InvestorCode AS investor_code, InvestorName AS investor_name,
  InvestorType AS investor_type, InvestorChannel AS investor_channel, Region AS region, Country AS country,
  BaseCurrency AS base_currency, CommitmentBucket AS commitment_bucket,
  RelationshipStartYear AS relationship_start_year, OnboardingOffice AS onboarding_office,
  ESGPreference AS esg_preference, TaxStatus AS tax_status, InvestorStatus AS investor_status
FROM iv
