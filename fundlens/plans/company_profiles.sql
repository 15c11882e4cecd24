-- Company profile table: one row per company from its current document.
WITH cur AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
)
SELECT permalink, name AS company_name, homepage_url, blog_url, description, number_of_employees,
       founded_day, founded_year, founded_month, total_money_raised, timezone('UTC', fetched_at) AS fetched_at
FROM cur
