-- Per round year: rounds with known amount and year, and the amounts at ranks ceil(q * n) for q = 0.5, 0.9, 0.99.
WITH cur AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), rounds AS (
  SELECT unnest(funding_rounds) AS r FROM cur
), known AS (
  SELECT r.funded_year AS fy, CAST(trunc(r.raised_amount) AS BIGINT) AS amt
  FROM rounds WHERE r.funded_year IS NOT NULL AND r.raised_amount IS NOT NULL
), per AS (
  SELECT fy, list_sort(list(amt)) AS v, count(*) AS n FROM known GROUP BY fy
)
SELECT fy AS funded_year, n AS rounds,
       v[CAST(greatest(1, ceil(CAST(0.5 AS DOUBLE) * n)) AS BIGINT)] AS p50,
       v[CAST(greatest(1, ceil(CAST(0.9 AS DOUBLE) * n)) AS BIGINT)] AS p90,
       v[CAST(greatest(1, ceil(CAST(0.99 AS DOUBLE) * n)) AS BIGINT)] AS p99
FROM per
