-- Market totals per round year, with the undated rounds as their own group.
WITH cur AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), rounds AS (
  SELECT permalink, unnest(funding_rounds) AS r, generate_subscripts(funding_rounds, 1) - 1 AS round_index FROM cur
)
SELECT r.funded_year AS funded_year, count(*) AS rounds, count(DISTINCT permalink) AS companies,
       CAST(sum(CAST(trunc(r.raised_amount) AS BIGINT)) AS BIGINT) AS amount,
       count(*) FILTER (WHERE r.raised_amount IS NULL) AS unknown_amount,
       count(*) FILTER (WHERE coalesce(len(r.investments), 0) = 0) AS no_investor
FROM rounds GROUP BY 1
