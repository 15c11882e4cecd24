-- Rounds of company documents and round documents, paired one to one.
WITH listed AS (
  SELECT permalink, CAST(trunc(r.raised_amount) AS BIGINT) AS raised_amount, r.funded_year AS funded_year, place,
         row_number() OVER (PARTITION BY permalink, trunc(r.raised_amount), r.funded_year ORDER BY place) AS n
  FROM (SELECT permalink, unnest(funding_rounds) AS r, unnest(range(len(funding_rounds))) AS place FROM (
    SELECT * FROM company_docs QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1))
), detailed AS (
  SELECT company_permalink AS permalink, CAST(trunc(raised_amount) AS BIGINT) AS raised_amount, funded_year,
         round_id, funded_month, currency,
         row_number() OVER (PARTITION BY company_permalink, trunc(raised_amount), funded_year ORDER BY round_id) AS n
  FROM (SELECT * FROM round_docs QUALIFY row_number() OVER (PARTITION BY round_id ORDER BY fetched_at DESC) = 1)
)
SELECT CASE WHEN d.round_id IS NULL THEN 'company' WHEN l.n IS NULL THEN 'round' ELSE 'both' END AS source,
       coalesce(l.permalink, d.permalink) AS permalink, coalesce(l.raised_amount, d.raised_amount) AS raised_amount,
       coalesce(l.funded_year, d.funded_year) AS funded_year, round_id, funded_month, currency
FROM listed l FULL JOIN detailed d ON l.permalink = d.permalink AND l.n = d.n
  AND coalesce(l.raised_amount, -1) = coalesce(d.raised_amount, -1) AND coalesce(l.funded_year, -1) = coalesce(d.funded_year, -1)
