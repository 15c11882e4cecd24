-- Each level of year, head count and investor kind by a filter of its own.
WITH cur AS (
  SELECT * FROM company_docs QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), rounds AS (
  SELECT permalink, unnest(range(len(funding_rounds))) AS place, unnest(funding_rounds) AS r,
         CASE WHEN number_of_employees IS NULL OR number_of_employees < 1 THEN 'unknown'
              WHEN number_of_employees <= 10 THEN '1-10' WHEN number_of_employees <= 50 THEN '11-50'
              WHEN number_of_employees <= 200 THEN '51-200' WHEN number_of_employees <= 1000 THEN '201-1000'
              ELSE '1001+' END AS band
  FROM cur
), named AS (SELECT permalink, place, unnest(r.investments) AS i FROM rounds),
kinds AS (
  SELECT permalink, place, 'person' AS kind FROM named WHERE i.person.permalink <> ''
  UNION SELECT permalink, place, 'company' FROM named WHERE i.company.permalink <> ''
  UNION SELECT permalink, place, 'financial-organization' FROM named WHERE i.financial_org.permalink <> ''
), tagged AS (
  SELECT r.*, coalesce(CAST(r.r.funded_year AS VARCHAR), 'unknown') AS year, coalesce(k.kind, 'none') AS kind
  FROM rounds r LEFT JOIN kinds k USING (permalink, place)
), levels AS (
  SELECT DISTINCT y AS funded_year, b AS band, k AS investor_kind, permalink, place, trunc(r.raised_amount) AS amount
  FROM tagged, LATERAL (SELECT unnest([year, 'all']) AS y), LATERAL (SELECT unnest([band, 'all']) AS b),
       LATERAL (SELECT unnest([kind, 'all']) AS k)
)
SELECT funded_year, band, investor_kind, count(*) AS rounds, count(DISTINCT permalink) AS companies,
       CAST(sum(amount) AS BIGINT) AS amount
FROM levels GROUP BY ALL
