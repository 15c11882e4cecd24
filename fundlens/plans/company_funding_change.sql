-- Cumulative funding through 2011 and 2012 and the change, per company.
WITH cur AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), rounds AS (
  SELECT permalink, unnest(funding_rounds) AS r FROM cur
), by_year AS (
  SELECT DISTINCT permalink,
         coalesce(CAST(trunc(r.raised_amount) AS BIGINT), 0) AS amt,
         coalesce(r.funded_year, 0) AS yr
  FROM rounds WHERE len(r.investments) > 0
), sums AS (
  SELECT permalink,
         CAST(sum(CASE WHEN yr <= 2011 THEN amt END) AS BIGINT) AS fb,
         CAST(sum(amt) AS BIGINT) AS ft
  FROM by_year WHERE yr <= 2012 GROUP BY permalink
)
SELECT permalink, fb AS funding_base, ft AS funding_target, CAST(ft - coalesce(fb, 0) AS BIGINT) AS funding_change
FROM sums
