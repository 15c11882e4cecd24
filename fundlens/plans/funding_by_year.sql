-- Distinct (company, amount, year) over rounds that list investors; unknowns as 0.
WITH cur AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), rounds AS (
  SELECT permalink, unnest(funding_rounds) AS r FROM cur
)
SELECT DISTINCT permalink, coalesce(CAST(trunc(r.raised_amount) AS BIGINT), 0) AS raised_amount,
       coalesce(r.funded_year, 0) AS funded_year
FROM rounds WHERE len(r.investments) > 0
