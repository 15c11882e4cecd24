-- Top 10 staged investors by change in cumulative portfolio funding 2011-2012, one row each.
WITH pf AS (
SELECT CASE WHEN json_valid(permalink) AND json_type(permalink) = 'ARRAY' AND json_array_length(permalink) = 1 THEN json_extract_string(permalink, '$[0]') END AS permalink, CASE WHEN json_valid(investment_amt) AND json_type(investment_amt) = 'ARRAY' AND json_array_length(investment_amt) = 1 THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(investment_amt, '$[0]') AS DECIMAL(38, 10))) AS BIGINT) END AS investment_amt,
       CASE WHEN json_valid(investment_year) AND json_type(investment_year) = 'ARRAY' AND json_array_length(investment_year) = 1 THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(investment_year, '$[0]') AS DECIMAL(38, 10))) AS INTEGER) END AS investment_year, CASE WHEN json_valid(investment_company) AND json_type(investment_company) = 'ARRAY' AND json_array_length(investment_company) = 1 THEN json_extract_string(investment_company, '$[0]') END AS investment_company
FROM staged_portfolio_rows
), iv AS (
SELECT CASE WHEN json_valid(permalink) AND json_type(permalink) = 'ARRAY' AND json_array_length(permalink) = 1 THEN json_extract_string(permalink, '$[0]') END AS permalink, CASE WHEN json_valid(first_name) AND json_type(first_name) = 'ARRAY' AND json_array_length(first_name) = 1 THEN json_extract_string(first_name, '$[0]') END AS first_name, CASE WHEN json_valid(last_name) AND json_type(last_name) = 'ARRAY' AND json_array_length(last_name) = 1 THEN json_extract_string(last_name, '$[0]') END AS last_name, CASE WHEN json_valid(company_name) AND json_type(company_name) = 'ARRAY' AND json_array_length(company_name) = 1 THEN json_extract_string(company_name, '$[0]') END AS company_name, CASE WHEN json_valid(homepage_url) AND json_type(homepage_url) = 'ARRAY' AND json_array_length(homepage_url) = 1 THEN json_extract_string(homepage_url, '$[0]') END AS homepage_url, CASE WHEN json_valid(blog_url) AND json_type(blog_url) = 'ARRAY' AND json_array_length(blog_url) = 1 THEN json_extract_string(blog_url, '$[0]') END AS blog_url, CASE WHEN json_valid(description) AND json_type(description) = 'ARRAY' AND json_array_length(description) = 1 THEN json_extract_string(description, '$[0]') END AS description, CASE WHEN json_valid(degree_type) AND json_type(degree_type) = 'ARRAY' AND json_array_length(degree_type) = 1 THEN json_extract_string(degree_type, '$[0]') END AS degree_type, CASE WHEN json_valid(degree_subject) AND json_type(degree_subject) = 'ARRAY' AND json_array_length(degree_subject) = 1 THEN json_extract_string(degree_subject, '$[0]') END AS degree_subject, CASE WHEN json_valid(institution) AND json_type(institution) = 'ARRAY' AND json_array_length(institution) = 1 THEN json_extract_string(institution, '$[0]') END AS institution, CASE WHEN json_valid(number_of_employees) AND json_type(number_of_employees) = 'ARRAY' AND json_array_length(number_of_employees) = 1 THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(number_of_employees, '$[0]') AS DECIMAL(38, 10))) AS INTEGER) END AS number_of_employees
FROM staged_investor_rows
), sums AS (
  SELECT permalink,
         CAST(sum(CASE WHEN coalesce(investment_year, 0) <= 2011 THEN investment_amt END) AS BIGINT) AS fb,
         CAST(sum(investment_amt) AS BIGINT) AS ft
  FROM pf WHERE coalesce(investment_year, 0) <= 2012 GROUP BY permalink
), ranked AS (
  SELECT permalink, fb, ft, ft - coalesce(fb, 0) AS fc,
         row_number() OVER (ORDER BY ft - coalesce(fb, 0) DESC NULLS LAST, permalink ASC) AS rnk
  FROM sums
)
SELECT DISTINCT CAST(r.rnk AS INTEGER) AS rank, r.permalink,
       coalesce(p.company_name, p.first_name || ' ' || p.last_name) AS investor_name,
       p.description, p.homepage_url,
       CASE WHEN r.fb IS NULL THEN NULL ELSE '$' || format('{:,}', r.fb) || '.00' END AS funding_base, CASE WHEN r.ft IS NULL THEN NULL ELSE '$' || format('{:,}', r.ft) || '.00' END AS funding_target, CASE WHEN r.fc IS NULL THEN NULL ELSE '$' || format('{:,}', r.fc) || '.00' END AS funding_change
FROM ranked r JOIN iv p ON p.permalink = r.permalink
WHERE r.rnk <= 10
