-- Distinct investor keys named in company rounds, tagged with their type.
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
SELECT DISTINCT investor, CAST(investor_type AS INTEGER) AS investor_type FROM (
  SELECT i['person']['permalink'] AS investor, 1 AS investor_type FROM inv
  UNION ALL SELECT i['company']['permalink'], 2 FROM inv
  UNION ALL SELECT i['financial_org']['permalink'], 3 FROM inv
) WHERE investor IS NOT NULL AND investor <> ''
