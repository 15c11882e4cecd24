-- Per investor and type: company-side items, portfolio items and their multiset intersection.
WITH cur AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), pcur AS (
  SELECT * FROM person_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), fcur AS (
  SELECT * FROM finorg_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), rounds AS (
  SELECT permalink, unnest(funding_rounds) AS r, generate_subscripts(funding_rounds, 1) - 1 AS round_index FROM cur
), inv AS (
  SELECT permalink, round_index, r.funded_year AS fy, CAST(trunc(r.raised_amount) AS BIGINT) AS amt,
         unnest(r.investments) AS i
  FROM rounds
), edges AS (
  SELECT permalink, round_index, fy, amt,
         coalesce(i['person']['permalink'], i['company']['permalink'], i['financial_org']['permalink']) AS investor, i
  FROM inv
), ri AS (
  SELECT DISTINCT permalink, round_index, investor, amt, fy FROM edges WHERE investor IS NOT NULL
), named AS (
  SELECT permalink, round_index, fy, amt, investor, investor_type FROM (
    SELECT permalink, round_index, fy, amt, i['person']['permalink'] AS investor, 1 AS investor_type FROM inv
    UNION ALL SELECT permalink, round_index, fy, amt, i['company']['permalink'], 2 FROM inv
    UNION ALL SELECT permalink, round_index, fy, amt, i['financial_org']['permalink'], 3 FROM inv
  ) WHERE investor IS NOT NULL
), listed AS (
  SELECT n.investor, n.investor_type AS t, c.name AS cn, n.amt, n.fy AS yr, count(*) AS l
  FROM named n JOIN cur c ON c.permalink = n.permalink GROUP BY ALL
), items AS (
  SELECT permalink AS investor, 1 AS t, unnest(investments) AS e FROM pcur
  UNION ALL SELECT permalink, 2, unnest(investments) FROM cur
  UNION ALL SELECT permalink, 3, unnest(investments) FROM fcur
), held AS (
  SELECT investor, t, e['funding_round']['company']['name'] AS cn,
         CAST(trunc(e['funding_round']['raised_amount']) AS BIGINT) AS amt, e['funding_round']['funded_year'] AS yr,
         count(*) AS h
  FROM items GROUP BY ALL
), both_ AS (
  SELECT coalesce(l.investor, h.investor) AS investor, coalesce(l.t, h.t) AS t,
         coalesce(l.l, 0) AS l, coalesce(h.h, 0) AS h
  FROM listed l FULL OUTER JOIN held h
    ON l.investor = h.investor AND l.t = h.t AND l.cn IS NOT DISTINCT FROM h.cn
   AND l.amt IS NOT DISTINCT FROM h.amt AND l.yr IS NOT DISTINCT FROM h.yr
)
SELECT investor, CAST(t AS INTEGER) AS investor_type, CAST(sum(l) AS BIGINT) AS listed, CAST(sum(h) AS BIGINT) AS held,
       CAST(sum(least(l, h)) AS BIGINT) AS matched
FROM both_ GROUP BY 1, 2
