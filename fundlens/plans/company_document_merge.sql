-- Latest company document per key over the snapshot table and the valid company responses.
WITH r AS (
  SELECT DISTINCT ON (response_id) * FROM doc_feed
), c AS (
  SELECT *, CASE WHEN http_status <> 200 THEN 'http_error'
            WHEN body IS NULL THEN 'malformed'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN json_type(body) <> 'OBJECT' THEN 'malformed'
            WHEN json_type(body, '$.permalink') IS DISTINCT FROM 'VARCHAR' THEN 'missing_key'
            WHEN json_extract_string(body, '$.permalink') = '' THEN 'missing_key'
            ELSE 'ok' END AS outcome FROM r
), cand AS (
  SELECT permalink, fetched_at, 'snapshot' AS source, CAST(NULL AS BIGINT) AS response_id, name,
         number_of_employees, total_money_raised, len(funding_rounds) AS round_count
  FROM company_docs
  UNION ALL
  SELECT json_extract_string(body, '$.permalink'), fetched_at, 'feed', response_id,
         json_extract_string(body, '$.name'), TRY_CAST(json_extract_string(body, '$.number_of_employees') AS INTEGER),
         json_extract_string(body, '$.total_money_raised'),
         CASE WHEN json_type(body, '$.funding_rounds') = 'ARRAY' THEN json_array_length(body, '$.funding_rounds') END
  FROM c WHERE outcome = 'ok' AND kind = 'company'
)
SELECT permalink, timezone('UTC', fetched_at) AS fetched_at, source, name, number_of_employees, total_money_raised,
       CAST(round_count AS INTEGER) AS round_count
FROM cand
QUALIFY row_number() OVER (PARTITION BY permalink
  ORDER BY fetched_at DESC, CASE source WHEN 'feed' THEN 0 ELSE 1 END, response_id DESC NULLS LAST) = 1
