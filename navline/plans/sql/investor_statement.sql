WITH cm AS (SELECT * FROM commitments QUALIFY row_number() OVER (PARTITION BY CommitmentID ORDER BY CommitmentID) = 1),
ic AS (SELECT * FROM investor_cashflows QUALIFY row_number() OVER (PARTITION BY InvestorCashflowID ORDER BY InvestorCashflowID) = 1),
nv AS (SELECT * FROM nav QUALIFY row_number() OVER (PARTITION BY NAVID ORDER BY LoadedAt DESC) = 1),
pairs AS (SELECT DISTINCT InvestorID, FundID FROM cm),
snap AS (SELECT p.InvestorID, p.FundID, n.NAVID, n.ValuationDateKey, n.NAV FROM pairs p JOIN nv n ON n.FundID = p.FundID),
c AS (
  SELECT s.NAVID, s.InvestorID, COALESCE(SUM(cm.CommitmentPctOfFund), 0) AS pct
  FROM snap s LEFT JOIN cm ON cm.InvestorID = s.InvestorID AND cm.FundID = s.FundID AND cm.CommitmentDateKey <= s.ValuationDateKey
  GROUP BY 1, 2
),
a AS (
  SELECT s.NAVID, s.InvestorID,
    COALESCE(SUM(CASE WHEN ic.Amount < 0 THEN -ic.Amount END), 0) AS contrib,
    COALESCE(SUM(CASE WHEN ic.Amount > 0 THEN ic.Amount END), 0) AS dist,
    COALESCE(SUM(CASE WHEN ic.Type IN ('FEE', 'EXPENSE') AND ic.Amount < 0 THEN -ic.Amount END), 0) AS fees
  FROM snap s LEFT JOIN ic ON ic.InvestorID = s.InvestorID AND ic.FundID = s.FundID AND ic.DateKey <= s.ValuationDateKey
  GROUP BY 1, 2
),
acct AS (
  SELECT s.InvestorID, s.FundID, s.NAVID, s.ValuationDateKey, a.contrib, a.dist, a.fees,
    CAST(round(s.NAV * c.pct, 2) AS DECIMAL(38,2)) AS nav_share
  FROM snap s JOIN c ON c.NAVID = s.NAVID AND c.InvestorID = s.InvestorID JOIN a ON a.NAVID = s.NAVID AND a.InvestorID = s.InvestorID
),
l AS (
  SELECT *, lag(nav_share) OVER w AS p_nav, lag(contrib) OVER w AS p_contrib, lag(dist) OVER w AS p_dist, lag(fees) OVER w AS p_fees
  FROM acct WINDOW w AS (PARTITION BY InvestorID, FundID ORDER BY ValuationDateKey ASC NULLS FIRST, NAVID ASC)
),
s AS (
  SELECT InvestorID AS investor_id, FundID AS fund_id, NAVID AS nav_id, ValuationDateKey AS valuation_date_key,
    CAST(COALESCE(p_nav, 0) AS DECIMAL(38,2)) AS opening_nav_share,
    CAST(contrib - COALESCE(p_contrib, 0) AS DECIMAL(38,2)) AS period_contributions,
    CAST(fees - COALESCE(p_fees, 0) AS DECIMAL(38,2)) AS period_fees,
    CAST(dist - COALESCE(p_dist, 0) AS DECIMAL(38,2)) AS period_distributions,
    nav_share AS closing_nav_share
  FROM l
)
SELECT *, CAST(closing_nav_share - opening_nav_share - period_contributions + period_distributions AS DECIMAL(38,2)) AS value_change FROM s
