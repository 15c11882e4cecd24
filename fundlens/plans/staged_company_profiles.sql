-- Typed company profiles unwrapped from the legacy staging table.
SELECT CASE WHEN json_valid(permalink) AND json_type(permalink) = 'ARRAY' AND json_array_length(permalink) = 1 THEN json_extract_string(permalink, '$[0]') END AS permalink, CASE WHEN json_valid(company_name) AND json_type(company_name) = 'ARRAY' AND json_array_length(company_name) = 1 THEN json_extract_string(company_name, '$[0]') END AS company_name,
       CASE WHEN json_valid(homepage_url) AND json_type(homepage_url) = 'ARRAY' AND json_array_length(homepage_url) = 1 THEN json_extract_string(homepage_url, '$[0]') END AS homepage_url, CASE WHEN json_valid(blog_url) AND json_type(blog_url) = 'ARRAY' AND json_array_length(blog_url) = 1 THEN json_extract_string(blog_url, '$[0]') END AS blog_url, CASE WHEN json_valid(description) AND json_type(description) = 'ARRAY' AND json_array_length(description) = 1 THEN json_extract_string(description, '$[0]') END AS description,
       CASE WHEN json_valid(number_of_employees) AND json_type(number_of_employees) = 'ARRAY' AND json_array_length(number_of_employees) = 1 THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(number_of_employees, '$[0]') AS DECIMAL(38, 10))) AS INTEGER) END AS number_of_employees, CASE WHEN json_valid(founded_day) AND json_type(founded_day) = 'ARRAY' AND json_array_length(founded_day) = 1 THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(founded_day, '$[0]') AS DECIMAL(38, 10))) AS INTEGER) END AS founded_day,
       CASE WHEN json_valid(founded_year) AND json_type(founded_year) = 'ARRAY' AND json_array_length(founded_year) = 1 THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(founded_year, '$[0]') AS DECIMAL(38, 10))) AS INTEGER) END AS founded_year, CASE WHEN json_valid(founded_month) AND json_type(founded_month) = 'ARRAY' AND json_array_length(founded_month) = 1 THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(founded_month, '$[0]') AS DECIMAL(38, 10))) AS INTEGER) END AS founded_month,
       CASE WHEN json_valid(total_money_raised) AND json_type(total_money_raised) = 'ARRAY' AND json_array_length(total_money_raised) = 1 THEN json_extract_string(total_money_raised, '$[0]') END AS total_money_raised
FROM staged_company_rows
