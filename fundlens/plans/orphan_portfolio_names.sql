-- Portfolio company names that match no company document name (trimmed, case ignored).
WITH cur AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), pcur AS (
  SELECT * FROM person_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), fcur AS (
  SELECT * FROM finorg_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), items AS (
  SELECT permalink AS who, unnest(investments) AS e FROM pcur
  UNION ALL SELECT permalink, unnest(investments) FROM fcur
  UNION ALL SELECT permalink, unnest(investments) FROM cur
), names AS (
  SELECT lower(trim(e['funding_round']['company']['name'])) AS cn, who FROM items
  WHERE e['funding_round']['company']['name'] IS NOT NULL
), known AS (
  SELECT DISTINCT lower(trim(name)) AS cn FROM company_docs WHERE name IS NOT NULL
)
SELECT cn AS company_name, count(*) AS entries, count(DISTINCT who) AS investors
FROM names WHERE cn NOT IN (SELECT cn FROM known) GROUP BY 1
