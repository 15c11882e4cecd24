-- Rounds and money raised per company and round year.
WITH cur AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), rounds AS (
  SELECT permalink, unnest(funding_rounds) AS r, generate_subscripts(funding_rounds, 1) - 1 AS round_index FROM cur
)
SELECT permalink, r.funded_year AS funded_year, count(*) AS rounds, CAST(sum(CAST(trunc(r.raised_amount) AS BIGINT)) AS BIGINT) AS amount
FROM rounds WHERE r.funded_year IS NOT NULL GROUP BY 1, 2
