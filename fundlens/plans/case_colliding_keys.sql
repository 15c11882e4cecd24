-- Keys that differ only by case or surrounding spaces across the three document tables.
WITH k AS (
  SELECT DISTINCT 'company_docs' AS t, permalink FROM company_docs
  UNION ALL SELECT DISTINCT 'person_docs', permalink FROM person_docs
  UNION ALL SELECT DISTINCT 'finorg_docs', permalink FROM finorg_docs
)
SELECT lower(trim(permalink)) AS folded_key, count(*) AS variants,
       array_to_string(list_sort(list_distinct(list(t))), ',') AS tables
FROM k GROUP BY 1 HAVING count(DISTINCT permalink) >= 2
