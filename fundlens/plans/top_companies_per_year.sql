-- Per round year, the 10 companies that raised the most that year.
WITH cur AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), rounds AS (
  SELECT permalink, unnest(funding_rounds) AS r, generate_subscripts(funding_rounds, 1) - 1 AS round_index FROM cur
), y AS (
  SELECT permalink, r.funded_year AS fy, sum(CAST(trunc(r.raised_amount) AS BIGINT)) AS raised FROM rounds
  WHERE r.funded_year IS NOT NULL GROUP BY 1, 2 HAVING sum(CAST(trunc(r.raised_amount) AS BIGINT)) IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fy ORDER BY raised DESC, permalink ASC) AS rn FROM y
)
SELECT fy AS funded_year, CAST(rn AS INTEGER) AS rank, permalink, CAST(raised AS BIGINT) AS raised
FROM ranked WHERE rn <= 10
