-- Per UTC day: responses, responses fetched before some earlier-delivered response, largest lateness.
WITH r AS (
  SELECT DISTINCT ON (response_id) response_id, fetched_at FROM doc_feed
), w AS (
  SELECT *, max(fetched_at) OVER (ORDER BY response_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM r
)
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS responses,
       count(*) FILTER (WHERE fetched_at < before) AS late,
       max(CASE WHEN fetched_at < before THEN (epoch_us(before) - epoch_us(fetched_at)) // 1000000 END) AS max_lateness_seconds
FROM w GROUP BY 1
