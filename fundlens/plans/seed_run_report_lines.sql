-- The whole job from the seed lists: its five reports as tagged report lines.
(
SELECT 'flagged_companies' AS report, CAST(NULL AS INTEGER) AS rank, permalink, company_name AS name, total_money_raised AS value FROM (
WITH seeds AS (
  SELECT DISTINCT trim(permalink) AS permalink FROM seed_lists
), cur_all AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), cur AS (
  SELECT * FROM cur_all WHERE permalink IN (SELECT permalink FROM seeds)
)
SELECT permalink, name AS company_name, homepage_url, blog_url,
       coalesce(CAST(founded_month AS VARCHAR) || '-', '') || coalesce(CAST(founded_day AS VARCHAR) || '-', '')
         || coalesce(CAST(founded_year AS VARCHAR), '') AS founded_date,
       coalesce(CAST(number_of_employees AS VARCHAR), '') AS number_of_employees,
       total_money_raised
FROM cur
WHERE lower(right(total_money_raised, 1)) = 'b'
)
)
UNION ALL
(
SELECT 'top_companies', rank, permalink, company_name, total_money_raised FROM (
WITH seeds AS (
  SELECT DISTINCT trim(permalink) AS permalink FROM seed_lists
), cur_all AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), cur AS (
  SELECT * FROM cur_all WHERE permalink IN (SELECT permalink FROM seeds)
), parsed AS (
  SELECT *, trim(total_money_raised) AS t FROM cur
), scored AS (
  SELECT *,
    CASE WHEN regexp_full_match(t, '\$(\d+(?:\.\d+)?)([kKmMbB]?)') THEN
      CAST(trunc(CAST(regexp_extract(t, '^\$(\d+(?:\.\d+)?)([kKmMbB]?)$', 1) AS DECIMAL(38, 8))
        * CASE lower(regexp_extract(t, '^\$(\d+(?:\.\d+)?)([kKmMbB]?)$', 2))
            WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 WHEN 'b' THEN 1000000000 ELSE 1 END) AS BIGINT)
    END AS amount
  FROM parsed
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY amount DESC NULLS LAST, permalink ASC) AS rnk FROM scored
)
SELECT CAST(rnk AS INTEGER) AS rank, permalink, amount, name AS company_name, homepage_url, blog_url,
       coalesce(CAST(founded_month AS VARCHAR) || '-', '') || coalesce(CAST(founded_day AS VARCHAR) || '-', '')
         || coalesce(CAST(founded_year AS VARCHAR), '') AS founded_date,
       coalesce(CAST(number_of_employees AS VARCHAR), '') AS number_of_employees,
       total_money_raised
FROM ranked WHERE rnk <= 10
)
)
UNION ALL
(
SELECT 'company_growth', rank, permalink, company_name, funding_change FROM (
WITH seeds AS (
  SELECT DISTINCT trim(permalink) AS permalink FROM seed_lists
), cur_all AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), cur AS (
  SELECT * FROM cur_all WHERE permalink IN (SELECT permalink FROM seeds)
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
)
)
UNION ALL
(
SELECT 'top_investors', rank, permalink, investor_name, funding FROM (
WITH seeds AS (
  SELECT DISTINCT trim(permalink) AS permalink FROM seed_lists
), cur_all AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), cur AS (
  SELECT * FROM cur_all WHERE permalink IN (SELECT permalink FROM seeds)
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
  SELECT * FROM cur_all WHERE permalink IN (SELECT investor FROM investors WHERE investor_type = 2)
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
, rows_ AS (
  SELECT p.permalink, coalesce(p.company_name, p.first_name || ' ' || p.last_name) AS investor_name,
         p.description, p.homepage_url, p.degree_type, p.degree_subject, p.institution, p.number_of_employees,
         t.total, CASE WHEN t.total IS NULL THEN NULL ELSE '$' || format('{:,}', t.total) || '.00' END AS funding
  FROM profiles p JOIN totals t ON t.permalink = p.permalink
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY total DESC NULLS LAST, permalink ASC NULLS FIRST,
    investor_name ASC NULLS FIRST, description ASC NULLS FIRST, homepage_url ASC NULLS FIRST,
    degree_type ASC NULLS FIRST, degree_subject ASC NULLS FIRST, institution ASC NULLS FIRST,
    number_of_employees ASC NULLS FIRST, funding ASC NULLS FIRST) AS rnk
  FROM rows_
)
SELECT CAST(rnk AS INTEGER) AS rank, permalink, investor_name, description, homepage_url, degree_type,
       degree_subject, institution, number_of_employees, funding
FROM ranked WHERE rnk <= 10
)
)
UNION ALL
(
SELECT 'investor_growth', rank, permalink, investor_name, funding_change FROM (
WITH seeds AS (
  SELECT DISTINCT trim(permalink) AS permalink FROM seed_lists
), cur_all AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), cur AS (
  SELECT * FROM cur_all WHERE permalink IN (SELECT permalink FROM seeds)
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
  SELECT * FROM cur_all WHERE permalink IN (SELECT investor FROM investors WHERE investor_type = 2)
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
, ranked AS (
  SELECT permalink, fb, ft, ft - coalesce(fb, 0) AS fc,
         row_number() OVER (ORDER BY ft - coalesce(fb, 0) DESC NULLS LAST, permalink ASC) AS rnk
  FROM sums
)
SELECT DISTINCT CAST(r.rnk AS INTEGER) AS rank, r.permalink,
       coalesce(p.company_name, p.first_name || ' ' || p.last_name) AS investor_name,
       p.description, p.homepage_url,
       CASE WHEN r.fb IS NULL THEN NULL ELSE '$' || format('{:,}', r.fb) || '.00' END AS funding_base, CASE WHEN r.ft IS NULL THEN NULL ELSE '$' || format('{:,}', r.ft) || '.00' END AS funding_target, CASE WHEN r.fc IS NULL THEN NULL ELSE '$' || format('{:,}', r.fc) || '.00' END AS funding_change
FROM ranked r JOIN profiles p ON p.permalink = r.permalink
WHERE r.rnk <= 10
)
)
