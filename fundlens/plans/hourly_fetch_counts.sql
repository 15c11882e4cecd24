-- Distinct responses and failures per kind in one-hour windows of fetch time (UTC).
WITH r AS (
  SELECT DISTINCT ON (response_id) * FROM doc_feed
)
SELECT date_trunc('hour', timezone('UTC', fetched_at)) AS window_start, kind, count(*) AS responses,
       count(*) FILTER (WHERE http_status <> 200) AS failures
FROM r GROUP BY 1, 2
