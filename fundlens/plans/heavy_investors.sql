-- Investors named in at least 1 % of all round investment entries that name an investor.
WITH cur AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), rounds AS (
  SELECT permalink, unnest(funding_rounds) AS r FROM cur
), inv AS (
  SELECT unnest(r.investments) AS i FROM rounds
), named AS (
  SELECT coalesce(i['person']['permalink'], i['company']['permalink'], i['financial_org']['permalink']) AS investor
  FROM inv
), counts AS (
  SELECT investor, count(*) AS mentions FROM named WHERE investor IS NOT NULL GROUP BY 1
), total AS (
  SELECT sum(mentions) AS n FROM counts
)
SELECT investor, mentions, CAST(mentions AS DOUBLE) / n AS share_of_all
FROM counts, total
WHERE mentions >= 0.01 * n
