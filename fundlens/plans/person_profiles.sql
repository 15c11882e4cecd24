-- Profile rows of every current person document, one per degree or one with NULL degree fields.
WITH pcur AS (
  SELECT * FROM person_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), degree_rows AS (
  SELECT permalink, unnest(degrees) AS d, generate_subscripts(degrees, 1) - 1 AS idx FROM pcur
)
SELECT p.permalink, 1 AS investor_type, CAST(d.idx AS INTEGER) AS degree_index, p.first_name, p.last_name,
       CAST(NULL AS VARCHAR) AS company_name, p.homepage_url, p.blog_url, p.affiliation_name AS description,
       d.d['degree_type'] AS degree_type, d.d['subject'] AS degree_subject, d.d['institution'] AS institution,
       CAST(NULL AS INTEGER) AS number_of_employees
FROM pcur p LEFT JOIN degree_rows d ON d.permalink = p.permalink
