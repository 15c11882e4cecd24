-- Years from founding to the first dated funding round.
WITH cur AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), rounds AS (
  SELECT permalink, unnest(funding_rounds) AS r, generate_subscripts(funding_rounds, 1) - 1 AS round_index FROM cur
), fy AS (
  SELECT permalink, min(r.funded_year) AS fry FROM rounds GROUP BY 1
)
SELECT c.permalink, c.founded_year, fy.fry AS first_round_year, fy.fry - c.founded_year AS lag_years
FROM cur c JOIN fy ON fy.permalink = c.permalink
WHERE c.founded_year IS NOT NULL AND fy.fry IS NOT NULL
