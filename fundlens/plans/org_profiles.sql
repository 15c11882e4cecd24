-- Profile rows of every current financial-organization and company document.
WITH fcur AS (
  SELECT * FROM finorg_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), cur AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
)
SELECT permalink, 3 AS investor_type, CAST(NULL AS INTEGER) AS degree_index, CAST(NULL AS VARCHAR) AS first_name,
       CAST(NULL AS VARCHAR) AS last_name, name AS company_name, homepage_url, blog_url, description,
       CAST(NULL AS VARCHAR) AS degree_type, CAST(NULL AS VARCHAR) AS degree_subject, CAST(NULL AS VARCHAR) AS institution,
       number_of_employees
FROM fcur
UNION ALL
SELECT permalink, 2, NULL, NULL, NULL, name, homepage_url, blog_url, description, NULL, NULL, NULL, number_of_employees
FROM cur
