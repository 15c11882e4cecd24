-- Per round year and investor kind: entries, distinct investors, money credited.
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
), k AS (
  SELECT fy,
         CASE WHEN i['person'] IS NOT NULL THEN 1 WHEN i['company'] IS NOT NULL THEN 2
              WHEN i['financial_org'] IS NOT NULL THEN 3 END AS t,
         CASE WHEN i['person'] IS NOT NULL THEN i['person']['permalink']
              WHEN i['company'] IS NOT NULL THEN i['company']['permalink']
              ELSE i['financial_org']['permalink'] END AS who,
         amt
  FROM inv
)
SELECT fy AS funded_year, CAST(t AS INTEGER) AS investor_type, count(*) AS investments,
       count(DISTINCT who) AS investors, CAST(sum(amt) AS BIGINT) AS credited
FROM k WHERE t IS NOT NULL GROUP BY 1, 2
