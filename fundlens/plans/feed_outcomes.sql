-- Outcome of every distinct response of the feed, with the body's key for good responses.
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
)
SELECT response_id, kind, timezone('UTC', fetched_at) AS fetched_at, http_status, outcome,
       CASE WHEN outcome = 'ok' THEN json_extract_string(body, '$.permalink') END AS permalink
FROM c
