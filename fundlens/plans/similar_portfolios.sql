-- All investor pairs (each with at least 3 backed companies) whose company sets have Jaccard >= 0.6.
WITH cur AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), rounds AS (
  SELECT permalink, unnest(funding_rounds) AS r FROM cur
), inv AS (
  SELECT permalink, unnest(r.investments) AS i FROM rounds
), edges AS (
  SELECT DISTINCT permalink AS company,
         coalesce(i['person']['permalink'], i['company']['permalink'], i['financial_org']['permalink']) AS investor
  FROM inv
), sizes AS (
  SELECT investor, count(*) AS n FROM edges WHERE investor IS NOT NULL GROUP BY 1 HAVING count(*) >= 3
), e AS (
  SELECT company, investor FROM edges WHERE investor IN (SELECT investor FROM sizes)
), pairs AS (
  SELECT a.investor AS ia, b.investor AS ib, count(*) AS inter
  FROM e a JOIN e b ON a.company = b.company AND a.investor < b.investor
  GROUP BY 1, 2
)
SELECT p.ia AS investor_a, p.ib AS investor_b, CAST(p.inter AS DOUBLE) / (sa.n + sb.n - p.inter) AS jaccard
FROM pairs p JOIN sizes sa ON sa.investor = p.ia JOIN sizes sb ON sb.investor = p.ib
WHERE CAST(p.inter AS DOUBLE) / (sa.n + sb.n - p.inter) >= 0.6
