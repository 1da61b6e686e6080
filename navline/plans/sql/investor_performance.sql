WITH cm AS (SELECT * FROM commitments QUALIFY row_number() OVER (PARTITION BY CommitmentID ORDER BY CommitmentID) = 1), ic AS (SELECT * FROM investor_cashflows QUALIFY row_number() OVER (PARTITION BY InvestorCashflowID ORDER BY InvestorCashflowID) = 1), nv AS (SELECT * FROM nav QUALIFY row_number() OVER (PARTITION BY NAVID ORDER BY LoadedAt DESC) = 1),
inv AS (SELECT DISTINCT InvestorID FROM cm),
fl AS (
  SELECT InvestorID, SUM(CASE WHEN AmountCHF < 0 THEN -AmountCHF END) AS p, SUM(CASE WHEN AmountCHF > 0 THEN AmountCHF END) AS d
  FROM ic WHERE DateKey <= 20251231 GROUP BY 1
),
h AS (SELECT InvestorID, FundID, SUM(CommitmentPctOfFund) AS pct FROM cm WHERE CommitmentDateKey <= 20251231 GROUP BY 1, 2),
ns AS (
  SELECT h.InvestorID, SUM(round(n.NAVCHF * h.pct, 2)) AS s FROM h JOIN nv n ON n.FundID = h.FundID AND n.ValuationDateKey = 20251231
  GROUP BY 1
),
fc AS (SELECT InvestorID, COUNT(DISTINCT FundID) AS n FROM cm WHERE CommitmentDateKey <= 20251231 GROUP BY 1),
j AS (
  SELECT inv.InvestorID, CAST(COALESCE(fc.n, 0) AS BIGINT) AS fund_count, CAST(COALESCE(fl.p, 0) AS DECIMAL(38,2)) AS paid_in_chf,
    CAST(COALESCE(fl.d, 0) AS DECIMAL(38,2)) AS distributions_chf, CAST(COALESCE(ns.s, 0) AS DECIMAL(38,2)) AS nav_share_chf
  FROM inv LEFT JOIN fc ON fc.InvestorID = inv.InvestorID LEFT JOIN fl ON fl.InvestorID = inv.InvestorID
  LEFT JOIN ns ON ns.InvestorID = inv.InvestorID
)
SELECT InvestorID AS investor_id, fund_count, paid_in_chf, distributions_chf, nav_share_chf,
  CASE WHEN (paid_in_chf) IS NULL OR (paid_in_chf) = 0 OR (distributions_chf) IS NULL THEN NULL ELSE CAST(sign(distributions_chf) * sign(paid_in_chf) * ((2 * abs(CAST((distributions_chf) * 10000000000 AS HUGEINT)) * 1000000 + abs(CAST((paid_in_chf) * 10000000000 AS HUGEINT))) // (2 * abs(CAST((paid_in_chf) * 10000000000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END AS dpi, CASE WHEN (paid_in_chf) IS NULL OR (paid_in_chf) = 0 OR (distributions_chf + nav_share_chf) IS NULL THEN NULL ELSE CAST(sign(distributions_chf + nav_share_chf) * sign(paid_in_chf) * ((2 * abs(CAST((distributions_chf + nav_share_chf) * 10000000000 AS HUGEINT)) * 1000000 + abs(CAST((paid_in_chf) * 10000000000 AS HUGEINT))) // (2 * abs(CAST((paid_in_chf) * 10000000000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END AS tvpi
FROM j
