WITH cm AS (SELECT * FROM commitments QUALIFY row_number() OVER (PARTITION BY CommitmentID ORDER BY CommitmentID) = 1)
SELECT CommitmentID AS commitment_id, CommitmentRef AS commitment_ref, FundID AS fund_id, InvestorID AS investor_id,
  CommitmentDateKey AS date_id, CASE WHEN CommitmentDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(CommitmentDateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS commitment_date, CommitmentAmount AS commitment_amount,
  CommitmentCurrency AS commitment_currency, FXRateToCHF AS fx_rate_to_chf,
  CommitmentAmountCHF AS commitment_amount_chf, CommitmentPctOfFund AS commitment_pct_of_fund,
  ClosingRound AS closing_round, CommitmentStatus AS commitment_status, SideLetterFlag AS side_letter_flag,
  MostFavoredNationFlag AS most_favored_nation_flag, CoInvestmentRightsFlag AS co_investment_rights_flag,
  FeeTermsBucket AS fee_terms_bucket, RecordSource AS record_source
FROM cm
