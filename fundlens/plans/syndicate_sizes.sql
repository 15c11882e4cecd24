-- Rounds per round year and number of distinct investors in the round.
WITH cur AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), rounds AS (
  SELECT permalink, unnest(funding_rounds) AS r, generate_subscripts(funding_rounds, 1) - 1 AS round_index FROM cur
)
SELECT r.funded_year AS funded_year,
       CAST(coalesce(len(list_distinct(list_filter(list_transform(r.investments,
         lambda i: coalesce(i['person']['permalink'], i['company']['permalink'], i['financial_org']['permalink'])),
         lambda x: x IS NOT NULL))), 0) AS INTEGER) AS size,
       count(*) AS rounds
FROM rounds GROUP BY 1, 2
