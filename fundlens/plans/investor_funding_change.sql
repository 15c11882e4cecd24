-- Cumulative portfolio funding through 2011 and 2012 and the change, per discovered investor.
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
  SELECT permalink, unnest(funding_rounds) AS r FROM cur
), inv AS (
  SELECT permalink, unnest(r.investments) AS i FROM rounds
), investors AS (
  SELECT DISTINCT investor, investor_type FROM (
    SELECT i['person']['permalink'] AS investor, 1 AS investor_type FROM inv
    UNION ALL SELECT i['company']['permalink'], 2 FROM inv
    UNION ALL SELECT i['financial_org']['permalink'], 3 FROM inv
  ) WHERE investor IS NOT NULL AND investor <> ''
), pdocs AS (
  SELECT * FROM pcur WHERE permalink IN (SELECT investor FROM investors WHERE investor_type = 1)
), cdocs AS (
  SELECT * FROM cur WHERE permalink IN (SELECT investor FROM investors WHERE investor_type = 2)
), fdocs AS (
  SELECT * FROM fcur WHERE permalink IN (SELECT investor FROM investors WHERE investor_type = 3)
), portfolio AS (
  SELECT permalink, 1 AS investor_type, unnest(investments) AS e FROM pdocs
  UNION ALL SELECT permalink, 2, unnest(investments) FROM cdocs
  UNION ALL SELECT permalink, 3, unnest(investments) FROM fdocs
), entries AS (
  SELECT permalink, 1 AS one,
         CAST(trunc(e['funding_round']['raised_amount']) AS BIGINT) AS amt,
         e['funding_round']['funded_year'] AS yr
  FROM portfolio
), degree_rows AS (
  SELECT permalink, unnest(degrees) AS d FROM pdocs
), profiles AS (
  SELECT p.permalink, CAST(NULL AS VARCHAR) AS company_name, p.first_name, p.last_name, p.homepage_url,
         p.affiliation_name AS description, d.d['degree_type'] AS degree_type, d.d['subject'] AS degree_subject,
         d.d['institution'] AS institution, CAST(NULL AS INTEGER) AS number_of_employees
  FROM pdocs p LEFT JOIN degree_rows d ON d.permalink = p.permalink
  UNION ALL
  SELECT permalink, name, NULL, NULL, homepage_url, description, NULL, NULL, NULL, number_of_employees FROM cdocs
  UNION ALL
  SELECT permalink, name, NULL, NULL, homepage_url, description, NULL, NULL, NULL, number_of_employees FROM fdocs
), keys AS (
  SELECT permalink FROM pdocs UNION SELECT permalink FROM cdocs UNION SELECT permalink FROM fdocs
), totals AS (
  SELECT k.permalink, count(e.one) AS entries, CAST(sum(e.amt) AS BIGINT) AS total
  FROM keys k LEFT JOIN entries e ON e.permalink = k.permalink GROUP BY k.permalink
), sums AS (
  SELECT permalink,
         CAST(sum(CASE WHEN coalesce(yr, 0) <= 2011 THEN amt END) AS BIGINT) AS fb,
         CAST(sum(amt) AS BIGINT) AS ft
  FROM entries WHERE coalesce(yr, 0) <= 2012 GROUP BY permalink
)
SELECT permalink, fb AS funding_base, ft AS funding_target, CAST(ft - coalesce(fb, 0) AS BIGINT) AS funding_change FROM sums
