-- Rounds that responses about watched companies show and stored documents lack.
WITH watched AS (SELECT DISTINCT trim(permalink, E' \t\n\x0b\f\r') AS permalink FROM seed_lists),
stored AS (
  SELECT permalink, CAST(trunc(r.raised_amount) AS BIGINT) AS raised_amount, r.funded_year AS funded_year
  FROM (SELECT permalink, unnest(funding_rounds) AS r FROM company_docs)
), valid AS (
  SELECT response_id, fetched_at, CAST(body AS JSON) AS doc FROM doc_feed
  WHERE kind = 'company' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), shown AS (
  SELECT response_id, fetched_at, doc ->> 'permalink' AS permalink, unnest(CAST(doc -> 'funding_rounds' AS JSON[])) AS r
  FROM valid WHERE json_type(doc, '$.funding_rounds') = 'ARRAY'
), rounds AS (
  SELECT response_id, fetched_at, permalink, CAST(trunc(CAST(r ->> 'raised_amount' AS DECIMAL(20, 2))) AS BIGINT) AS raised_amount,
         CAST(r ->> 'funded_year' AS INTEGER) AS funded_year
  FROM shown WHERE permalink IN (SELECT permalink FROM watched)
)
SELECT permalink, raised_amount, funded_year, timezone('UTC', min(fetched_at)) AS first_seen_at,
       arg_min(response_id, (fetched_at, response_id)) AS response_id
FROM rounds r
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.permalink = r.permalink
  AND s.raised_amount IS NOT DISTINCT FROM r.raised_amount AND s.funded_year IS NOT DISTINCT FROM r.funded_year)
GROUP BY ALL
