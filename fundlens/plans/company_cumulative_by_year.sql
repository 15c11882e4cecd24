-- Running total per company for every year from its first dated round to 2013.
WITH cur AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), rounds AS (
  SELECT permalink, unnest(funding_rounds) AS r, generate_subscripts(funding_rounds, 1) - 1 AS round_index FROM cur
), yearly AS (
  SELECT permalink, r.funded_year AS yr, sum(CAST(trunc(r.raised_amount) AS BIGINT)) AS amt FROM rounds
  WHERE r.funded_year IS NOT NULL AND r.funded_year <= 2013 GROUP BY 1, 2
), spans AS (
  SELECT permalink, min(yr) AS fy FROM yearly GROUP BY 1
), years AS (
  SELECT permalink, unnest(range(fy, 2014)) AS year FROM spans
)
SELECT y.permalink, CAST(y.year AS INTEGER) AS year, CAST(coalesce(sum(yy.amt), 0) AS BIGINT) AS cumulative
FROM years y LEFT JOIN yearly yy ON yy.permalink = y.permalink AND yy.yr <= y.year
GROUP BY 1, 2
