-- Funding per round year in the documents current at each month end, one state at a time.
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
), months AS (
  SELECT unnest(generate_series(date_trunc('month', min(timezone('UTC', fetched_at))) + INTERVAL 1 MONTH,
                                date_trunc('month', max(timezone('UTC', fetched_at))) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS known_at
  FROM versions
), cur AS (
  SELECT known_at, permalink, rounds FROM months JOIN versions ON timezone('UTC', fetched_at) < known_at
  QUALIFY row_number() OVER (PARTITION BY known_at, permalink ORDER BY fetched_at DESC, response_id DESC NULLS LAST) = 1
), rounds AS (SELECT known_at, permalink, unnest(rounds) AS r FROM cur)
SELECT known_at, r.year AS funded_year, count(*) AS rounds, count(DISTINCT permalink) AS companies, CAST(sum(r.amount) AS BIGINT) AS amount
FROM rounds WHERE r.year IS NOT NULL GROUP BY ALL
