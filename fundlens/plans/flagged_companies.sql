-- Companies whose profile total ends in 'b' or 'B' (no pinned keys), with the founding date as text.
WITH cur AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
)
SELECT permalink, name AS company_name, homepage_url, blog_url,
       coalesce(CAST(founded_month AS VARCHAR) || '-', '') || coalesce(CAST(founded_day AS VARCHAR) || '-', '')
         || coalesce(CAST(founded_year AS VARCHAR), '') AS founded_date,
       coalesce(CAST(number_of_employees AS VARCHAR), '') AS number_of_employees,
       total_money_raised
FROM cur
WHERE lower(right(total_money_raised, 1)) = 'b'
