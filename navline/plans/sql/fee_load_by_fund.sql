WITH cf AS (SELECT * FROM cashflows QUALIFY row_number() OVER (PARTITION BY CashflowID ORDER BY LoadedAt DESC) = 1),
g AS (
  SELECT FundID AS fund_id,
    CAST(-COALESCE(SUM(CASE WHEN Type = 'FEE' THEN AmountCHF END), 0) AS DECIMAL(38,2)) AS fees_chf,
    CAST(-COALESCE(SUM(CASE WHEN Type = 'EXPENSE' THEN AmountCHF END), 0) AS DECIMAL(38,2)) AS expenses_chf,
    CAST(COALESCE(SUM(CASE WHEN AmountCHF < 0 THEN -AmountCHF END), 0) AS DECIMAL(38,2)) AS paid_in_chf
  FROM cf WHERE FundID IS NOT NULL GROUP BY 1
)
SELECT fund_id, fees_chf, expenses_chf, paid_in_chf, CASE WHEN (paid_in_chf) IS NULL OR (paid_in_chf) = 0 OR (fees_chf + expenses_chf) IS NULL THEN NULL ELSE CAST(sign(fees_chf + expenses_chf) * sign(paid_in_chf) * ((2 * abs(CAST((fees_chf + expenses_chf) * 10000000000 AS HUGEINT)) * 1000000 + abs(CAST((paid_in_chf) * 10000000000 AS HUGEINT))) // (2 * abs(CAST((paid_in_chf) * 10000000000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END AS fee_share FROM g
