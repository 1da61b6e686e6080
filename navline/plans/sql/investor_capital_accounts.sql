WITH cm AS (SELECT * FROM commitments QUALIFY row_number() OVER (PARTITION BY CommitmentID ORDER BY CommitmentID) = 1), ic AS (SELECT * FROM investor_cashflows QUALIFY row_number() OVER (PARTITION BY InvestorCashflowID ORDER BY InvestorCashflowID) = 1), nv AS (SELECT * FROM nav QUALIFY row_number() OVER (PARTITION BY NAVID ORDER BY LoadedAt DESC) = 1),
pairs AS (SELECT DISTINCT InvestorID, FundID FROM cm),
snap AS (SELECT p.InvestorID, p.FundID, n.NAVID, n.ValuationDateKey, n.NAV FROM pairs p JOIN nv n ON n.FundID = p.FundID),
c AS (
  SELECT s.NAVID, s.InvestorID, SUM(cm.CommitmentAmount) AS committed, SUM(cm.CommitmentPctOfFund) AS pct
  FROM snap s LEFT JOIN cm ON cm.InvestorID = s.InvestorID AND cm.FundID = s.FundID AND cm.CommitmentDateKey <= s.ValuationDateKey
  GROUP BY 1, 2
),
a AS (
  SELECT s.NAVID, s.InvestorID, SUM(CASE WHEN ic.Amount < 0 THEN -ic.Amount END) AS contrib,
    SUM(CASE WHEN ic.Amount > 0 THEN ic.Amount END) AS dist
  FROM snap s LEFT JOIN ic ON ic.InvestorID = s.InvestorID AND ic.FundID = s.FundID AND ic.DateKey <= s.ValuationDateKey
  GROUP BY 1, 2
)
SELECT s.InvestorID AS investor_id, s.FundID AS fund_id, s.NAVID AS nav_id, s.ValuationDateKey AS valuation_date_key,
  CAST(COALESCE(c.committed, 0) AS DECIMAL(38,2)) AS committed, CAST(COALESCE(a.contrib, 0) AS DECIMAL(38,2)) AS contributions,
  CAST(COALESCE(a.dist, 0) AS DECIMAL(38,2)) AS distributions,
  CAST(COALESCE(c.committed, 0) - COALESCE(a.contrib, 0) AS DECIMAL(38,2)) AS unfunded,
  CAST(round(s.NAV * COALESCE(c.pct, 0), 2) AS DECIMAL(38,2)) AS nav_share
FROM snap s JOIN c ON c.NAVID = s.NAVID AND c.InvestorID = s.InvestorID JOIN a ON a.NAVID = s.NAVID AND a.InvestorID = s.InvestorID
