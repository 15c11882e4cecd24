-- Per investor: rounds and companies backed, year span and round money joined.
WITH cur AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), rounds AS (
  SELECT permalink, unnest(funding_rounds) AS r, generate_subscripts(funding_rounds, 1) - 1 AS round_index FROM cur
), inv AS (
  SELECT permalink, round_index, r.funded_year AS fy, CAST(trunc(r.raised_amount) AS BIGINT) AS amt,
         unnest(r.investments) AS i
  FROM rounds
), edges AS (
  SELECT permalink, round_index, fy, amt,
         coalesce(i['person']['permalink'], i['company']['permalink'], i['financial_org']['permalink']) AS investor, i
  FROM inv
), ri AS (
  SELECT DISTINCT permalink, round_index, investor, amt, fy FROM edges WHERE investor IS NOT NULL
)
SELECT investor, count(*) AS rounds, count(DISTINCT permalink) AS companies, min(fy) AS first_year,
       max(fy) AS last_year, CAST(sum(amt) AS BIGINT) AS joined_amount
FROM ri GROUP BY 1
