-- Growth ranks before and after the feed's documents, for the first ten of either.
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
), landed AS (
  SELECT permalink, fetched_at, CAST(NULL AS BIGINT) AS response_id,
         list_transform(funding_rounds, lambda r: {'amount': CAST(trunc(r.raised_amount) AS BIGINT), 'year': r.funded_year,
           'backed': coalesce(len(r.investments), 0) > 0}) AS rounds
  FROM company_docs
), versions AS (
  SELECT * FROM landed UNION ALL
  SELECT json_extract_string(body, '$.permalink'), fetched_at, response_id,
         list_transform(json_extract(body, '$.funding_rounds[*]'), lambda r: {
           'amount': CAST(trunc(CAST(r ->> 'raised_amount' AS DECIMAL(20, 2))) AS BIGINT), 'year': CAST(r ->> 'funded_year' AS INTEGER),
           'backed': coalesce(json_array_length(r, '$.investments'), 0) > 0})
  FROM c WHERE outcome = 'ok' AND kind = 'company'
), states AS (
  SELECT 'old' AS age, * FROM landed UNION ALL SELECT 'new', * FROM versions
), cur AS (
  SELECT * FROM states QUALIFY row_number() OVER (
    PARTITION BY age, permalink ORDER BY fetched_at DESC, response_id DESC NULLS LAST) = 1
), rounds AS (
  SELECT DISTINCT age, permalink, coalesce(r.amount, 0) AS amount, coalesce(r.year, 0) AS year
  FROM (SELECT age, permalink, unnest(rounds) AS r FROM cur) WHERE r.backed
), changes AS (
  SELECT age, permalink, CAST(coalesce(sum(amount) FILTER (year > 2011), 0) AS BIGINT) AS change
  FROM rounds WHERE year <= 2012 GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY age ORDER BY change DESC, permalink) AS INTEGER) AS rank FROM changes
)
SELECT permalink, o.rank AS old_rank, n.rank AS new_rank, o.change AS old_change, n.change AS new_change
FROM (SELECT * FROM ranked WHERE age = 'old') o FULL JOIN (SELECT * FROM ranked WHERE age = 'new') n USING (permalink)
WHERE o.rank <= 10 OR n.rank <= 10
