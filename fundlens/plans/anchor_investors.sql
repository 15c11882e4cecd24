-- (company, investor) pairs where the investor joined at least 2 and at least half of the company's rounds with investors.
WITH cur AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), rounds AS (
  SELECT permalink, unnest(funding_rounds) AS r, generate_subscripts(funding_rounds, 1) - 1 AS round_index FROM cur
), inv AS (
  SELECT permalink, round_index, unnest(r.investments) AS i FROM rounds
), ri AS (
  SELECT DISTINCT permalink, round_index,
         coalesce(i['person']['permalink'], i['company']['permalink'], i['financial_org']['permalink']) AS investor
  FROM inv
), ri2 AS (
  SELECT * FROM ri WHERE investor IS NOT NULL
), cr AS (
  SELECT permalink, count(DISTINCT round_index) AS company_rounds FROM ri2 GROUP BY 1
), j AS (
  SELECT permalink, investor, count(*) AS rounds_joined FROM ri2 GROUP BY 1, 2
)
SELECT j.permalink AS company, j.investor, j.rounds_joined, cr.company_rounds,
       CAST(j.rounds_joined AS DOUBLE) / cr.company_rounds AS share
FROM j JOIN cr USING (permalink)
WHERE j.rounds_joined >= 2 AND CAST(j.rounds_joined AS DOUBLE) / cr.company_rounds >= 0.5
