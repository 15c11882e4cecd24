-- Typed investor portfolio rows unwrapped from the legacy staging table.
SELECT CASE WHEN json_valid(permalink) AND json_type(permalink) = 'ARRAY' AND json_array_length(permalink) = 1 THEN json_extract_string(permalink, '$[0]') END AS permalink, CASE WHEN json_valid(investment_amt) AND json_type(investment_amt) = 'ARRAY' AND json_array_length(investment_amt) = 1 THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(investment_amt, '$[0]') AS DECIMAL(38, 10))) AS BIGINT) END AS investment_amt,
       CASE WHEN json_valid(investment_year) AND json_type(investment_year) = 'ARRAY' AND json_array_length(investment_year) = 1 THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(investment_year, '$[0]') AS DECIMAL(38, 10))) AS INTEGER) END AS investment_year, CASE WHEN json_valid(investment_company) AND json_type(investment_company) = 'ARRAY' AND json_array_length(investment_company) = 1 THEN json_extract_string(investment_company, '$[0]') END AS investment_company
FROM staged_portfolio_rows
