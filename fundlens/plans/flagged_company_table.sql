-- The company profile table with top10 = 1 where the stated total ends in 'b' or 'B'.
WITH cur AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
)
SELECT permalink, name AS company_name, homepage_url, blog_url, description, number_of_employees, founded_day,
       founded_year, founded_month, total_money_raised,
       CASE WHEN lower(right(total_money_raised, 1)) = 'b' THEN 1 END AS top10
FROM cur
