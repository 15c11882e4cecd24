-- Null and blank counts of every top-level column of the current documents.
WITH cur_company_docs AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
),
cur_person_docs AS (
  SELECT * FROM person_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
),
cur_finorg_docs AS (
  SELECT * FROM finorg_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
)
SELECT 'company_docs' AS table_name, 'permalink' AS column_name, count(*) AS docs, count(*) FILTER (WHERE permalink IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match(permalink, '\s*')) AS blanks, CAST(count(*) FILTER (WHERE permalink IS NULL) AS DOUBLE) / count(*) AS null_share FROM cur_company_docs
UNION ALL
SELECT 'company_docs' AS table_name, 'name' AS column_name, count(*) AS docs, count(*) FILTER (WHERE name IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match(name, '\s*')) AS blanks, CAST(count(*) FILTER (WHERE name IS NULL) AS DOUBLE) / count(*) AS null_share FROM cur_company_docs
UNION ALL
SELECT 'company_docs' AS table_name, 'homepage_url' AS column_name, count(*) AS docs, count(*) FILTER (WHERE homepage_url IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match(homepage_url, '\s*')) AS blanks, CAST(count(*) FILTER (WHERE homepage_url IS NULL) AS DOUBLE) / count(*) AS null_share FROM cur_company_docs
UNION ALL
SELECT 'company_docs' AS table_name, 'blog_url' AS column_name, count(*) AS docs, count(*) FILTER (WHERE blog_url IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match(blog_url, '\s*')) AS blanks, CAST(count(*) FILTER (WHERE blog_url IS NULL) AS DOUBLE) / count(*) AS null_share FROM cur_company_docs
UNION ALL
SELECT 'company_docs' AS table_name, 'description' AS column_name, count(*) AS docs, count(*) FILTER (WHERE description IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match(description, '\s*')) AS blanks, CAST(count(*) FILTER (WHERE description IS NULL) AS DOUBLE) / count(*) AS null_share FROM cur_company_docs
UNION ALL
SELECT 'company_docs' AS table_name, 'number_of_employees' AS column_name, count(*) AS docs, count(*) FILTER (WHERE number_of_employees IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE number_of_employees IS NULL) AS DOUBLE) / count(*) AS null_share FROM cur_company_docs
UNION ALL
SELECT 'company_docs' AS table_name, 'founded_day' AS column_name, count(*) AS docs, count(*) FILTER (WHERE founded_day IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE founded_day IS NULL) AS DOUBLE) / count(*) AS null_share FROM cur_company_docs
UNION ALL
SELECT 'company_docs' AS table_name, 'founded_year' AS column_name, count(*) AS docs, count(*) FILTER (WHERE founded_year IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE founded_year IS NULL) AS DOUBLE) / count(*) AS null_share FROM cur_company_docs
UNION ALL
SELECT 'company_docs' AS table_name, 'founded_month' AS column_name, count(*) AS docs, count(*) FILTER (WHERE founded_month IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE founded_month IS NULL) AS DOUBLE) / count(*) AS null_share FROM cur_company_docs
UNION ALL
SELECT 'company_docs' AS table_name, 'total_money_raised' AS column_name, count(*) AS docs, count(*) FILTER (WHERE total_money_raised IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match(total_money_raised, '\s*')) AS blanks, CAST(count(*) FILTER (WHERE total_money_raised IS NULL) AS DOUBLE) / count(*) AS null_share FROM cur_company_docs
UNION ALL
SELECT 'company_docs' AS table_name, 'funding_rounds' AS column_name, count(*) AS docs, count(*) FILTER (WHERE funding_rounds IS NULL) AS nulls, count(*) FILTER (WHERE len(funding_rounds) = 0) AS blanks, CAST(count(*) FILTER (WHERE funding_rounds IS NULL) AS DOUBLE) / count(*) AS null_share FROM cur_company_docs
UNION ALL
SELECT 'company_docs' AS table_name, 'investments' AS column_name, count(*) AS docs, count(*) FILTER (WHERE investments IS NULL) AS nulls, count(*) FILTER (WHERE len(investments) = 0) AS blanks, CAST(count(*) FILTER (WHERE investments IS NULL) AS DOUBLE) / count(*) AS null_share FROM cur_company_docs
UNION ALL
SELECT 'company_docs' AS table_name, 'fetched_at' AS column_name, count(*) AS docs, count(*) FILTER (WHERE fetched_at IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE fetched_at IS NULL) AS DOUBLE) / count(*) AS null_share FROM cur_company_docs
UNION ALL
SELECT 'person_docs' AS table_name, 'permalink' AS column_name, count(*) AS docs, count(*) FILTER (WHERE permalink IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match(permalink, '\s*')) AS blanks, CAST(count(*) FILTER (WHERE permalink IS NULL) AS DOUBLE) / count(*) AS null_share FROM cur_person_docs
UNION ALL
SELECT 'person_docs' AS table_name, 'first_name' AS column_name, count(*) AS docs, count(*) FILTER (WHERE first_name IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match(first_name, '\s*')) AS blanks, CAST(count(*) FILTER (WHERE first_name IS NULL) AS DOUBLE) / count(*) AS null_share FROM cur_person_docs
UNION ALL
SELECT 'person_docs' AS table_name, 'last_name' AS column_name, count(*) AS docs, count(*) FILTER (WHERE last_name IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match(last_name, '\s*')) AS blanks, CAST(count(*) FILTER (WHERE last_name IS NULL) AS DOUBLE) / count(*) AS null_share FROM cur_person_docs
UNION ALL
SELECT 'person_docs' AS table_name, 'homepage_url' AS column_name, count(*) AS docs, count(*) FILTER (WHERE homepage_url IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match(homepage_url, '\s*')) AS blanks, CAST(count(*) FILTER (WHERE homepage_url IS NULL) AS DOUBLE) / count(*) AS null_share FROM cur_person_docs
UNION ALL
SELECT 'person_docs' AS table_name, 'blog_url' AS column_name, count(*) AS docs, count(*) FILTER (WHERE blog_url IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match(blog_url, '\s*')) AS blanks, CAST(count(*) FILTER (WHERE blog_url IS NULL) AS DOUBLE) / count(*) AS null_share FROM cur_person_docs
UNION ALL
SELECT 'person_docs' AS table_name, 'affiliation_name' AS column_name, count(*) AS docs, count(*) FILTER (WHERE affiliation_name IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match(affiliation_name, '\s*')) AS blanks, CAST(count(*) FILTER (WHERE affiliation_name IS NULL) AS DOUBLE) / count(*) AS null_share FROM cur_person_docs
UNION ALL
SELECT 'person_docs' AS table_name, 'degrees' AS column_name, count(*) AS docs, count(*) FILTER (WHERE degrees IS NULL) AS nulls, count(*) FILTER (WHERE len(degrees) = 0) AS blanks, CAST(count(*) FILTER (WHERE degrees IS NULL) AS DOUBLE) / count(*) AS null_share FROM cur_person_docs
UNION ALL
SELECT 'person_docs' AS table_name, 'investments' AS column_name, count(*) AS docs, count(*) FILTER (WHERE investments IS NULL) AS nulls, count(*) FILTER (WHERE len(investments) = 0) AS blanks, CAST(count(*) FILTER (WHERE investments IS NULL) AS DOUBLE) / count(*) AS null_share FROM cur_person_docs
UNION ALL
SELECT 'person_docs' AS table_name, 'fetched_at' AS column_name, count(*) AS docs, count(*) FILTER (WHERE fetched_at IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE fetched_at IS NULL) AS DOUBLE) / count(*) AS null_share FROM cur_person_docs
UNION ALL
SELECT 'finorg_docs' AS table_name, 'permalink' AS column_name, count(*) AS docs, count(*) FILTER (WHERE permalink IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match(permalink, '\s*')) AS blanks, CAST(count(*) FILTER (WHERE permalink IS NULL) AS DOUBLE) / count(*) AS null_share FROM cur_finorg_docs
UNION ALL
SELECT 'finorg_docs' AS table_name, 'name' AS column_name, count(*) AS docs, count(*) FILTER (WHERE name IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match(name, '\s*')) AS blanks, CAST(count(*) FILTER (WHERE name IS NULL) AS DOUBLE) / count(*) AS null_share FROM cur_finorg_docs
UNION ALL
SELECT 'finorg_docs' AS table_name, 'homepage_url' AS column_name, count(*) AS docs, count(*) FILTER (WHERE homepage_url IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match(homepage_url, '\s*')) AS blanks, CAST(count(*) FILTER (WHERE homepage_url IS NULL) AS DOUBLE) / count(*) AS null_share FROM cur_finorg_docs
UNION ALL
SELECT 'finorg_docs' AS table_name, 'blog_url' AS column_name, count(*) AS docs, count(*) FILTER (WHERE blog_url IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match(blog_url, '\s*')) AS blanks, CAST(count(*) FILTER (WHERE blog_url IS NULL) AS DOUBLE) / count(*) AS null_share FROM cur_finorg_docs
UNION ALL
SELECT 'finorg_docs' AS table_name, 'description' AS column_name, count(*) AS docs, count(*) FILTER (WHERE description IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match(description, '\s*')) AS blanks, CAST(count(*) FILTER (WHERE description IS NULL) AS DOUBLE) / count(*) AS null_share FROM cur_finorg_docs
UNION ALL
SELECT 'finorg_docs' AS table_name, 'number_of_employees' AS column_name, count(*) AS docs, count(*) FILTER (WHERE number_of_employees IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE number_of_employees IS NULL) AS DOUBLE) / count(*) AS null_share FROM cur_finorg_docs
UNION ALL
SELECT 'finorg_docs' AS table_name, 'investments' AS column_name, count(*) AS docs, count(*) FILTER (WHERE investments IS NULL) AS nulls, count(*) FILTER (WHERE len(investments) = 0) AS blanks, CAST(count(*) FILTER (WHERE investments IS NULL) AS DOUBLE) / count(*) AS null_share FROM cur_finorg_docs
UNION ALL
SELECT 'finorg_docs' AS table_name, 'fetched_at' AS column_name, count(*) AS docs, count(*) FILTER (WHERE fetched_at IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE fetched_at IS NULL) AS DOUBLE) / count(*) AS null_share FROM cur_finorg_docs
