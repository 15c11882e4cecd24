-- Top 10 companies by change in cumulative funding 2011-2012 over the staging tables.
WITH f AS (
SELECT CASE WHEN json_valid(permalink) AND json_type(permalink) = 'ARRAY' AND json_array_length(permalink) = 1 THEN json_extract_string(permalink, '$[0]') END AS permalink, coalesce(CASE WHEN json_valid(raised_amount) AND json_type(raised_amount) = 'ARRAY' AND json_array_length(raised_amount) = 1 THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(raised_amount, '$[0]') AS DECIMAL(38, 10))) AS BIGINT) END, 0) AS raised_amount,
       CASE WHEN json_valid(funded_year) AND json_type(funded_year) = 'ARRAY' AND json_array_length(funded_year) = 1 THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(funded_year, '$[0]') AS DECIMAL(38, 10))) AS INTEGER) END AS funded_year, CASE WHEN json_valid(person_permalink) AND json_type(person_permalink) = 'ARRAY' AND json_array_length(person_permalink) = 1 THEN json_extract_string(person_permalink, '$[0]') END AS person_permalink,
       CASE WHEN json_valid(comp_permalink) AND json_type(comp_permalink) = 'ARRAY' AND json_array_length(comp_permalink) = 1 THEN json_extract_string(comp_permalink, '$[0]') END AS comp_permalink, CASE WHEN json_valid(fin_permalink) AND json_type(fin_permalink) = 'ARRAY' AND json_array_length(fin_permalink) = 1 THEN json_extract_string(fin_permalink, '$[0]') END AS fin_permalink
FROM staged_funding_rows
), p AS (
SELECT CASE WHEN json_valid(permalink) AND json_type(permalink) = 'ARRAY' AND json_array_length(permalink) = 1 THEN json_extract_string(permalink, '$[0]') END AS permalink, CASE WHEN json_valid(company_name) AND json_type(company_name) = 'ARRAY' AND json_array_length(company_name) = 1 THEN json_extract_string(company_name, '$[0]') END AS company_name,
       CASE WHEN json_valid(homepage_url) AND json_type(homepage_url) = 'ARRAY' AND json_array_length(homepage_url) = 1 THEN json_extract_string(homepage_url, '$[0]') END AS homepage_url, CASE WHEN json_valid(blog_url) AND json_type(blog_url) = 'ARRAY' AND json_array_length(blog_url) = 1 THEN json_extract_string(blog_url, '$[0]') END AS blog_url, CASE WHEN json_valid(description) AND json_type(description) = 'ARRAY' AND json_array_length(description) = 1 THEN json_extract_string(description, '$[0]') END AS description,
       CASE WHEN json_valid(number_of_employees) AND json_type(number_of_employees) = 'ARRAY' AND json_array_length(number_of_employees) = 1 THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(number_of_employees, '$[0]') AS DECIMAL(38, 10))) AS INTEGER) END AS number_of_employees, CASE WHEN json_valid(founded_day) AND json_type(founded_day) = 'ARRAY' AND json_array_length(founded_day) = 1 THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(founded_day, '$[0]') AS DECIMAL(38, 10))) AS INTEGER) END AS founded_day,
       CASE WHEN json_valid(founded_year) AND json_type(founded_year) = 'ARRAY' AND json_array_length(founded_year) = 1 THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(founded_year, '$[0]') AS DECIMAL(38, 10))) AS INTEGER) END AS founded_year, CASE WHEN json_valid(founded_month) AND json_type(founded_month) = 'ARRAY' AND json_array_length(founded_month) = 1 THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(founded_month, '$[0]') AS DECIMAL(38, 10))) AS INTEGER) END AS founded_month,
       CASE WHEN json_valid(total_money_raised) AND json_type(total_money_raised) = 'ARRAY' AND json_array_length(total_money_raised) = 1 THEN json_extract_string(total_money_raised, '$[0]') END AS total_money_raised
FROM staged_company_rows
), by_year AS (
  SELECT DISTINCT permalink, raised_amount AS amt, coalesce(funded_year, 0) AS yr FROM f
), sums AS (
  SELECT permalink, CAST(sum(CASE WHEN yr <= 2011 THEN amt END) AS BIGINT) AS fb, CAST(sum(amt) AS BIGINT) AS ft
  FROM by_year WHERE yr <= 2012 GROUP BY permalink
), ranked AS (
  SELECT permalink, fb, ft, ft - coalesce(fb, 0) AS fc,
         row_number() OVER (ORDER BY ft - coalesce(fb, 0) DESC NULLS LAST, permalink ASC) AS rnk
  FROM sums
)
SELECT DISTINCT CAST(r.rnk AS INTEGER) AS rank, r.permalink, p.company_name, p.description, p.homepage_url,
       coalesce(CAST(p.number_of_employees AS VARCHAR), '') AS number_of_employees,
       CASE WHEN r.fb IS NULL THEN NULL ELSE '$' || format('{:,}', r.fb) || '.00' END AS funding_base, CASE WHEN r.ft IS NULL THEN NULL ELSE '$' || format('{:,}', r.ft) || '.00' END AS funding_target, CASE WHEN r.fc IS NULL THEN NULL ELSE '$' || format('{:,}', r.fc) || '.00' END AS funding_change
FROM ranked r JOIN p ON p.permalink = r.permalink
WHERE r.rnk <= 10
