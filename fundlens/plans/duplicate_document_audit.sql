-- Rows, distinct rows, keys, re-fetched keys and extra copies per document table.
SELECT 'company_docs' AS table_name, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM company_docs)) AS distinct_rows,
       count(DISTINCT permalink) AS keys,
       (SELECT count(*) FROM (SELECT permalink FROM company_docs GROUP BY 1 HAVING count(DISTINCT fetched_at) > 1)) AS refetched_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM company_docs)) AS extra_copies
FROM company_docs
UNION ALL
SELECT 'person_docs' AS table_name, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM person_docs)) AS distinct_rows,
       count(DISTINCT permalink) AS keys,
       (SELECT count(*) FROM (SELECT permalink FROM person_docs GROUP BY 1 HAVING count(DISTINCT fetched_at) > 1)) AS refetched_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM person_docs)) AS extra_copies
FROM person_docs
UNION ALL
SELECT 'finorg_docs' AS table_name, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM finorg_docs)) AS distinct_rows,
       count(DISTINCT permalink) AS keys,
       (SELECT count(*) FROM (SELECT permalink FROM finorg_docs GROUP BY 1 HAVING count(DISTINCT fetched_at) > 1)) AS refetched_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM finorg_docs)) AS extra_copies
FROM finorg_docs
