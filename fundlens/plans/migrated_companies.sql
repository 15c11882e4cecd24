-- Companies of the legacy staging tables with their distinct profiles, rounds and investments.
WITH profile_rows AS (SELECT DISTINCT * FROM (
SELECT CASE WHEN json_valid(permalink) AND json_type(permalink) = 'ARRAY' AND json_array_length(permalink) = 1 THEN json_extract_string(permalink, '$[0]') END AS permalink, CASE WHEN json_valid(company_name) AND json_type(company_name) = 'ARRAY' AND json_array_length(company_name) = 1 THEN json_extract_string(company_name, '$[0]') END AS company_name,
       CASE WHEN json_valid(homepage_url) AND json_type(homepage_url) = 'ARRAY' AND json_array_length(homepage_url) = 1 THEN json_extract_string(homepage_url, '$[0]') END AS homepage_url, CASE WHEN json_valid(blog_url) AND json_type(blog_url) = 'ARRAY' AND json_array_length(blog_url) = 1 THEN json_extract_string(blog_url, '$[0]') END AS blog_url, CASE WHEN json_valid(description) AND json_type(description) = 'ARRAY' AND json_array_length(description) = 1 THEN json_extract_string(description, '$[0]') END AS description,
       CASE WHEN json_valid(number_of_employees) AND json_type(number_of_employees) = 'ARRAY' AND json_array_length(number_of_employees) = 1 THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(number_of_employees, '$[0]') AS DECIMAL(38, 10))) AS INTEGER) END AS number_of_employees, CASE WHEN json_valid(founded_day) AND json_type(founded_day) = 'ARRAY' AND json_array_length(founded_day) = 1 THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(founded_day, '$[0]') AS DECIMAL(38, 10))) AS INTEGER) END AS founded_day,
       CASE WHEN json_valid(founded_year) AND json_type(founded_year) = 'ARRAY' AND json_array_length(founded_year) = 1 THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(founded_year, '$[0]') AS DECIMAL(38, 10))) AS INTEGER) END AS founded_year, CASE WHEN json_valid(founded_month) AND json_type(founded_month) = 'ARRAY' AND json_array_length(founded_month) = 1 THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(founded_month, '$[0]') AS DECIMAL(38, 10))) AS INTEGER) END AS founded_month,
       CASE WHEN json_valid(total_money_raised) AND json_type(total_money_raised) = 'ARRAY' AND json_array_length(total_money_raised) = 1 THEN json_extract_string(total_money_raised, '$[0]') END AS total_money_raised
FROM staged_company_rows
) WHERE permalink IS NOT NULL),
profiles AS (
  SELECT permalink, count(*) AS profiles, any_value(p) AS p FROM profile_rows p GROUP BY permalink
), funding AS (
  SELECT CASE WHEN json_valid(permalink) AND json_type(permalink) = 'ARRAY' AND json_array_length(permalink) = 1 THEN json_extract_string(permalink, '$[0]') END AS permalink,
         TRY_CAST(CASE WHEN json_valid(raised_amount) AND json_type(raised_amount) = 'ARRAY' AND json_array_length(raised_amount) = 1 THEN json_extract_string(raised_amount, '$[0]') END AS DECIMAL(38, 10)) AS amount,
         TRY_CAST(CASE WHEN json_valid(funded_year) AND json_type(funded_year) = 'ARRAY' AND json_array_length(funded_year) = 1 THEN json_extract_string(funded_year, '$[0]') END AS DECIMAL(38, 10)) AS year,
         CASE WHEN json_valid(person_permalink) AND json_type(person_permalink) = 'ARRAY' AND json_array_length(person_permalink) = 1 THEN json_extract_string(person_permalink, '$[0]') END AS person,
         CASE WHEN json_valid(comp_permalink) AND json_type(comp_permalink) = 'ARRAY' AND json_array_length(comp_permalink) = 1 THEN json_extract_string(comp_permalink, '$[0]') END AS company,
         CASE WHEN json_valid(fin_permalink) AND json_type(fin_permalink) = 'ARRAY' AND json_array_length(fin_permalink) = 1 THEN json_extract_string(fin_permalink, '$[0]') END AS org
  FROM staged_funding_rows
), rounds AS (
  SELECT permalink, amount, year, count(DISTINCT nullif(person, '')) + count(DISTINCT nullif(company, ''))
         + count(DISTINCT nullif(org, '')) AS investments
  FROM funding WHERE permalink IS NOT NULL GROUP BY ALL
), totals AS (
  SELECT permalink, count(*) AS rounds, sum(investments) AS investments, trunc(sum(amount)) AS raised FROM rounds GROUP BY 1
)
SELECT permalink, CAST(coalesce(profiles, 0) AS INTEGER) AS profiles,
       CASE WHEN profiles = 1 THEN p.company_name END AS company_name,
       CASE WHEN profiles = 1 THEN p.number_of_employees END AS number_of_employees,
       CASE WHEN profiles = 1 THEN p.total_money_raised END AS total_money_raised,
       CAST(coalesce(rounds, 0) AS INTEGER) AS rounds, CAST(coalesce(investments, 0) AS INTEGER) AS investments,
       CAST(raised AS BIGINT) AS raised
FROM profiles FULL JOIN totals USING (permalink)
