-- Top 10 companies by the dollar total written in their profile.
WITH cur AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), parsed AS (
  SELECT *, trim(total_money_raised) AS t FROM cur
), scored AS (
  SELECT *,
    CASE WHEN regexp_full_match(t, '\$(\d+(?:\.\d+)?)([kKmMbB]?)') THEN
      CAST(trunc(CAST(regexp_extract(t, '^\$(\d+(?:\.\d+)?)([kKmMbB]?)$', 1) AS DECIMAL(38, 8))
        * CASE lower(regexp_extract(t, '^\$(\d+(?:\.\d+)?)([kKmMbB]?)$', 2))
            WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 WHEN 'b' THEN 1000000000 ELSE 1 END) AS BIGINT)
    END AS amount
  FROM parsed
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY amount DESC NULLS LAST, permalink ASC) AS rnk FROM scored
)
SELECT CAST(rnk AS INTEGER) AS rank, permalink, amount, name AS company_name, homepage_url, blog_url,
       coalesce(CAST(founded_month AS VARCHAR) || '-', '') || coalesce(CAST(founded_day AS VARCHAR) || '-', '')
         || coalesce(CAST(founded_year AS VARCHAR), '') AS founded_date,
       coalesce(CAST(number_of_employees AS VARCHAR), '') AS number_of_employees,
       total_money_raised
FROM ranked WHERE rnk <= 10
