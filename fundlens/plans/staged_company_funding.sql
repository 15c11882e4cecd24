-- Typed company funding rows unwrapped from the legacy staging table; unknown amount 0.
SELECT CASE WHEN json_valid(permalink) AND json_type(permalink) = 'ARRAY' AND json_array_length(permalink) = 1 THEN json_extract_string(permalink, '$[0]') END AS permalink, coalesce(CASE WHEN json_valid(raised_amount) AND json_type(raised_amount) = 'ARRAY' AND json_array_length(raised_amount) = 1 THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(raised_amount, '$[0]') AS DECIMAL(38, 10))) AS BIGINT) END, 0) AS raised_amount,
       CASE WHEN json_valid(funded_year) AND json_type(funded_year) = 'ARRAY' AND json_array_length(funded_year) = 1 THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(funded_year, '$[0]') AS DECIMAL(38, 10))) AS INTEGER) END AS funded_year, CASE WHEN json_valid(person_permalink) AND json_type(person_permalink) = 'ARRAY' AND json_array_length(person_permalink) = 1 THEN json_extract_string(person_permalink, '$[0]') END AS person_permalink,
       CASE WHEN json_valid(comp_permalink) AND json_type(comp_permalink) = 'ARRAY' AND json_array_length(comp_permalink) = 1 THEN json_extract_string(comp_permalink, '$[0]') END AS comp_permalink, CASE WHEN json_valid(fin_permalink) AND json_type(fin_permalink) = 'ARRAY' AND json_array_length(fin_permalink) = 1 THEN json_extract_string(fin_permalink, '$[0]') END AS fin_permalink
FROM staged_funding_rows
