-- Per round year, the 10 investors credited with the most round money.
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
), per AS (
  SELECT fy, investor, sum(amt) AS amount, count(*) AS rounds FROM edges
  WHERE fy IS NOT NULL AND investor IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fy ORDER BY amount DESC NULLS LAST, investor ASC) AS rn FROM per
)
SELECT fy AS funded_year, CAST(rn AS INTEGER) AS rank, investor, CAST(amount AS BIGINT) AS amount, rounds
FROM ranked WHERE rn <= 10
