-- Per kind and folded requested key: fetches, successful fetches and their latest times.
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
SELECT kind, lower(trim(requested_key)) AS key, count(*) AS fetches, count(*) FILTER (WHERE outcome = 'ok') AS ok,
       timezone('UTC', max(fetched_at)) AS last_fetched_at,
       timezone('UTC', max(fetched_at) FILTER (WHERE outcome = 'ok')) AS last_ok_at
FROM c GROUP BY 1, 2
