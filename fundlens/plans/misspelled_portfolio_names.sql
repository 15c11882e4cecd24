-- Portfolio names that match no company, with the companies one typing error away.
WITH companies AS (
  SELECT *, nullif(lower(trim(name, E' \t\n\x0b\f\r')), '') AS folded FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
),
people AS (SELECT * FROM person_docs QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1),
orgs AS (SELECT * FROM finorg_docs QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1),
portfolios AS (
  SELECT permalink, 1 AS kind, investments FROM people
  UNION ALL SELECT permalink, 2, investments FROM companies
  UNION ALL SELECT permalink, 3, investments FROM orgs
),
entries AS (
  SELECT permalink AS investor, kind, unnest(range(len(investments))) AS place, unnest(investments).funding_round AS r
  FROM portfolios
),
rounds AS (SELECT permalink, unnest(funding_rounds) AS r FROM companies),
named AS (SELECT permalink, r.funded_year AS year, trunc(r.raised_amount) AS amount, unnest(r.investments) AS i FROM rounds),
backers AS (
  SELECT permalink, year, amount, 1 AS kind, i.person.permalink AS investor FROM named
  UNION SELECT permalink, year, amount, 2, i.company.permalink FROM named
  UNION SELECT permalink, year, amount, 3, i.financial_org.permalink FROM named
),
misspelled AS (
  SELECT investor, kind, r, lower(trim(r.company.name, E' \t\n\x0b\f\r')) AS name FROM entries
  WHERE name <> '' AND name NOT IN (SELECT folded FROM companies WHERE folded IS NOT NULL)
),
pairs AS (
  SELECT m.name, c.permalink, c.folded FROM (SELECT DISTINCT name FROM misspelled) m JOIN companies c
    ON abs(length(m.name) - length(c.folded)) <= 1 AND damerau_levenshtein(m.name, c.folded) = 1
)
SELECT name AS portfolio_name, p.permalink, p.folded AS company_name, count(*) AS entries,
       count(*) FILTER (EXISTS (SELECT 1 FROM backers b WHERE b.permalink = p.permalink AND b.kind = m.kind
         AND b.investor = m.investor AND b.year IS NOT DISTINCT FROM m.r.funded_year
         AND b.amount IS NOT DISTINCT FROM trunc(m.r.raised_amount))) AS confirmed
FROM pairs p JOIN misspelled m USING (name) GROUP BY ALL
