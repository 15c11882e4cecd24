-- Top 10 companies by change in cumulative funding from 2011 to 2012.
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
), ranked AS (
  SELECT permalink, fb, ft, ft - coalesce(fb, 0) AS fc,
         row_number() OVER (ORDER BY ft - coalesce(fb, 0) DESC NULLS LAST, permalink ASC) AS rnk
  FROM sums
)
SELECT CAST(r.rnk AS INTEGER) AS rank, c.permalink, c.name AS company_name, c.description, c.homepage_url,
       coalesce(CAST(c.number_of_employees AS VARCHAR), '') AS number_of_employees,
       CASE WHEN r.fb IS NULL THEN NULL ELSE '$' || format('{:,}', r.fb) || '.00' END AS funding_base,
       CASE WHEN r.ft IS NULL THEN NULL ELSE '$' || format('{:,}', r.ft) || '.00' END AS funding_target,
       CASE WHEN r.fc IS NULL THEN NULL ELSE '$' || format('{:,}', r.fc) || '.00' END AS funding_change
FROM ranked r JOIN cur c ON c.permalink = r.permalink
WHERE r.rnk <= 10
