-- Latest valid response per (kind, permalink) of the feed and its number of distinct valid responses.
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
)
SELECT kind, permalink, response_id, timezone('UTC', fetched_at) AS fetched_at,
       count(*) OVER (PARTITION BY kind, permalink) AS versions
FROM v
QUALIFY row_number() OVER (PARTITION BY kind, permalink ORDER BY fetched_at DESC, response_id DESC) = 1
