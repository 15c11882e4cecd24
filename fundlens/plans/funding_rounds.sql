-- One row per listed round of every current company document.
WITH cur AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), rounds AS (
  SELECT permalink, unnest(funding_rounds) AS r, generate_subscripts(funding_rounds, 1) - 1 AS round_index FROM cur
)
SELECT permalink, CAST(round_index AS INTEGER) AS round_index, CAST(trunc(r.raised_amount) AS BIGINT) AS raised_amount,
       r.funded_year AS funded_year, CAST(coalesce(len(r.investments), 0) AS INTEGER) AS investments
FROM rounds
