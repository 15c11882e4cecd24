-- Each discovered investor key with whether the collection of its type holds it.
WITH cur AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), rounds AS (
  SELECT permalink, unnest(funding_rounds) AS r, generate_subscripts(funding_rounds, 1) - 1 AS round_index FROM cur
), inv AS (
  SELECT permalink, round_index, r, unnest(r.investments) AS i,
         generate_subscripts(r.investments, 1) - 1 AS investment_index
  FROM rounds
), investors AS (
  SELECT DISTINCT investor, investor_type FROM (
    SELECT i['person']['permalink'] AS investor, 1 AS investor_type FROM inv
    UNION ALL SELECT i['company']['permalink'], 2 FROM inv
    UNION ALL SELECT i['financial_org']['permalink'], 3 FROM inv
  ) WHERE investor IS NOT NULL AND investor <> ''
), known AS (
  SELECT permalink, 1 AS investor_type, max(fetched_at) AS fetched_at FROM person_docs GROUP BY permalink
  UNION ALL SELECT permalink, 2, max(fetched_at) FROM company_docs GROUP BY permalink
  UNION ALL SELECT permalink, 3, max(fetched_at) FROM finorg_docs GROUP BY permalink
)
SELECT v.investor, CAST(v.investor_type AS INTEGER) AS investor_type, k.fetched_at IS NOT NULL AS found,
       timezone('UTC', k.fetched_at) AS fetched_at
FROM investors v LEFT JOIN known k ON k.permalink = v.investor AND k.investor_type = v.investor_type
