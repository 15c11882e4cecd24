-- Current company documents named by any seed list (keys trimmed, case kept).
WITH keys AS (SELECT DISTINCT trim(permalink) AS permalink FROM seed_lists),
cur AS (
  SELECT * FROM company_docs WHERE permalink IN (SELECT permalink FROM keys)
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
)
SELECT permalink, timezone('UTC', fetched_at) AS fetched_at, CAST(coalesce(len(funding_rounds), 0) AS INTEGER) AS round_count
FROM cur
