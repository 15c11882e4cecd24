-- Round count, raised total and investment entries of each company's latest valid feed document.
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
), v AS (
  SELECT kind, json_extract_string(body, '$.permalink') AS permalink, response_id, fetched_at, body FROM c WHERE outcome = 'ok'
), latest AS (
  SELECT * FROM v WHERE kind = 'company'
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT permalink, timezone('UTC', fetched_at) AS fetched_at,
       CAST(coalesce(json_array_length(body, '$.funding_rounds'), 0) AS INTEGER) AS rounds,
       CAST(coalesce(list_sum(list_transform(json_extract(body, '$.funding_rounds[*].raised_amount'),
         lambda x: CAST(trunc(TRY_CAST(json_extract_string(x, '$') AS DECIMAL(20, 2))) AS BIGINT))), 0) AS BIGINT) AS total,
       CAST(coalesce(list_sum(list_transform(json_extract(body, '$.funding_rounds[*]'),
         lambda x: coalesce(json_array_length(x, '$.investments'), 0))), 0) AS INTEGER) AS investments
FROM latest
