WITH names AS (SELECT DISTINCT InvestorID AS id, regexp_replace(lower(strip_accents(InvestorName)), '[^\p{L}\p{Nd}]', '', 'g') AS n FROM investors WHERE InvestorName IS NOT NULL),
pairs AS (SELECT a.id, a.n, b.id AS other, a.n = b.n AS same FROM names a JOIN names b ON a.id <> b.id AND a.n <> '' AND b.n <> ''
  AND abs(length(a.n) - length(b.n)) <= 1 AND levenshtein(a.n, b.n) <= 1)
SELECT id AS investor_id, n AS folded_name, count(*) FILTER (same) AS same_name_count, count(*) FILTER (NOT same) AS similar_name_count,
  coalesce(min(other) FILTER (same), min(other)) AS match_id FROM pairs GROUP BY id, n
