-- Company funding table: one row per round investment of current documents.
WITH cur AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), rounds AS (
  SELECT permalink, unnest(funding_rounds) AS r, generate_subscripts(funding_rounds, 1) - 1 AS round_index FROM cur
), inv AS (
  SELECT permalink, round_index, r, unnest(r.investments) AS i,
         generate_subscripts(r.investments, 1) - 1 AS investment_index
  FROM rounds
)
SELECT permalink, CAST(round_index AS INTEGER) AS round_index, CAST(investment_index AS INTEGER) AS investment_index,
       coalesce(CAST(trunc(r.raised_amount) AS BIGINT), 0) AS raised_amount, r.funded_year AS funded_year,
       i['person']['permalink'] AS person_permalink, i['company']['permalink'] AS comp_permalink,
       i['financial_org']['permalink'] AS fin_permalink
FROM inv
