-- Investor keys named in rounds with no document of the named type.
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
), named AS (
  SELECT permalink, investor, investor_type FROM (
    SELECT permalink, i['person']['permalink'] AS investor, 1 AS investor_type FROM inv
    UNION ALL SELECT permalink, i['company']['permalink'], 2 FROM inv
    UNION ALL SELECT permalink, i['financial_org']['permalink'], 3 FROM inv
  ) WHERE investor IS NOT NULL
), known AS (
  SELECT DISTINCT permalink, 1 AS t FROM person_docs
  UNION ALL SELECT DISTINCT permalink, 2 FROM company_docs
  UNION ALL SELECT DISTINCT permalink, 3 FROM finorg_docs
)
SELECT investor, CAST(investor_type AS INTEGER) AS investor_type, count(*) AS mentions,
       count(DISTINCT permalink) AS companies
FROM named n
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.permalink = n.investor AND k.t = n.investor_type)
GROUP BY 1, 2
