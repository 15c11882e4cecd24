-- Per seed list and trimmed key: exact and case-only resolution, seed rows, first time added.
WITH s AS (
  SELECT list_name, trim(permalink) AS k, added_at FROM seed_lists
), g AS (
  SELECT list_name, k, count(*) AS entries, min(added_at) AS fa FROM s GROUP BY 1, 2
), keys AS (
  SELECT DISTINCT permalink FROM company_docs
)
SELECT list_name, k AS key, k IN (SELECT permalink FROM keys) AS resolved,
       (NOT (k IN (SELECT permalink FROM keys))) AND lower(k) IN (SELECT lower(permalink) FROM keys) AS case_only,
       entries, timezone('UTC', fa) AS first_added
FROM g
