SELECT * FROM funds ORDER BY FundID LIMIT 10
