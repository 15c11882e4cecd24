-- Bursts of fetches per kind: a gap of an hour or more starts a new one.
WITH responses AS (SELECT * FROM doc_feed QUALIFY row_number() OVER (PARTITION BY response_id) = 1),
marked AS (
  SELECT kind, fetched_at, http_status,
         coalesce(fetched_at - lag(fetched_at) OVER w >= INTERVAL 60 MINUTE, TRUE) AS starts
  FROM responses WINDOW w AS (PARTITION BY kind ORDER BY fetched_at)
), numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY kind ORDER BY fetched_at) AS burst FROM marked
)
SELECT kind, timezone('UTC', min(fetched_at)) AS burst_start, timezone('UTC', max(fetched_at)) AS burst_end,
       count(*) AS responses, count(*) FILTER (http_status <> 200) AS failures
FROM numbered GROUP BY kind, burst
