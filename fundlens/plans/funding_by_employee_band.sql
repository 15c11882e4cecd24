-- Companies, rounds and money raised by company head-count band.
WITH cur AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), rounds AS (
  SELECT permalink, unnest(funding_rounds) AS r, generate_subscripts(funding_rounds, 1) - 1 AS round_index FROM cur
), per AS (
  SELECT permalink, coalesce(len(funding_rounds), 0) AS n_rounds,
         CASE WHEN number_of_employees IS NULL OR number_of_employees < 1 THEN 'unknown'
              WHEN number_of_employees <= 10 THEN '1-10' WHEN number_of_employees <= 50 THEN '11-50'
              WHEN number_of_employees <= 200 THEN '51-200' WHEN number_of_employees <= 1000 THEN '201-1000'
              ELSE '1001+' END AS band
  FROM cur
), raised AS (
  SELECT permalink, sum(CAST(trunc(r.raised_amount) AS BIGINT)) AS a FROM rounds GROUP BY 1
)
SELECT band, count(*) AS companies, CAST(sum(n_rounds) AS BIGINT) AS rounds, CAST(sum(a) AS BIGINT) AS amount
FROM per LEFT JOIN raised USING (permalink) GROUP BY 1
