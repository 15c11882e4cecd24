-- (company, amount, year) values shared by two or more rounds with investors.
WITH cur AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), rounds AS (
  SELECT permalink, unnest(funding_rounds) AS r, generate_subscripts(funding_rounds, 1) - 1 AS round_index FROM cur
)
SELECT permalink, coalesce(CAST(trunc(r.raised_amount) AS BIGINT), 0) AS raised_amount, coalesce(r.funded_year, 0) AS funded_year, count(*) AS rounds
FROM rounds WHERE len(r.investments) > 0
GROUP BY 1, 2, 3 HAVING count(*) >= 2
