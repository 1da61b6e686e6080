WITH cf AS (SELECT * FROM cashflows QUALIFY row_number() OVER (PARTITION BY CashflowID ORDER BY LoadedAt DESC) = 1), nv AS (SELECT * FROM nav QUALIFY row_number() OVER (PARTITION BY NAVID ORDER BY LoadedAt DESC) = 1), fd AS (SELECT * FROM funds QUALIFY row_number() OVER (PARTITION BY FundID ORDER BY FundID) = 1),
roll AS (
  SELECT n.NAVID,
    COALESCE(SUM(CASE WHEN c.Amount < 0 THEN -c.Amount END), 0) AS p,
    COALESCE(SUM(CASE WHEN c.Amount > 0 THEN c.Amount END), 0) AS d,
    COALESCE(SUM(CASE WHEN c.AmountCHF < 0 THEN -c.AmountCHF END), 0) AS pc,
    COALESCE(SUM(CASE WHEN c.AmountCHF > 0 THEN c.AmountCHF END), 0) AS dc
  FROM nv n LEFT JOIN cf c ON c.FundID = n.FundID AND CASE WHEN c.DateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(c.DateKey AS VARCHAR), '%Y%m%d') AS DATE) END <= CASE WHEN n.ValuationDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(n.ValuationDateKey AS VARCHAR), '%Y%m%d') AS DATE) END
  GROUP BY n.NAVID
),
snap AS (
  SELECT n.NAVID AS nav_id, n.FundID AS fund_id, n.FundCode AS fund_code, n.ValuationDateKey AS valuation_date_key,
    CASE WHEN n.ValuationDateKey BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(n.ValuationDateKey AS VARCHAR), '%Y%m%d') AS DATE) END AS valuation_date, n.QuarterEnd AS quarter_end, n.QuarterSequence AS quarter_sequence,
    f.FundName AS fund_name, f.VintageYear AS vintage_year, f.Strategy AS strategy, f.SubStrategy AS sub_strategy,
    f.Geography AS geography, f.Manager AS manager, f.Status AS fund_status, n.Currency AS currency,
    f.FundSize AS fund_size, n.NAV AS nav_amount, n.UnfundedCommitment AS unfunded_commitment,
    CAST(r.p AS DECIMAL(38,2)) AS cumulative_paid_in, CAST(r.d AS DECIMAL(38,2)) AS cumulative_distributions,
    CAST(r.d - r.p AS DECIMAL(38,2)) AS cumulative_net_cashflow, f.FundSizeCHFAtFinalClose AS fund_size_chf_final_close,
    n.FXRateToCHF AS fx_rate_to_chf, n.NAVCHF AS nav_amount_chf, n.UnfundedCommitmentCHF AS unfunded_commitment_chf,
    CAST(r.pc AS DECIMAL(38,2)) AS cumulative_paid_in_chf, CAST(r.dc AS DECIMAL(38,2)) AS cumulative_distributions_chf,
    CAST(r.dc - r.pc AS DECIMAL(38,2)) AS cumulative_net_cashflow_chf, n.ValuationStatus AS valuation_status
  FROM nv n JOIN roll r ON r.NAVID = n.NAVID LEFT JOIN fd f ON f.FundID = n.FundID
)
SELECT * FROM snap
