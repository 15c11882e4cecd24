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
candidates AS (
  SELECT e.investor, e.kind, e.place, c.permalink AS company, b.permalink IS NOT NULL AS confirmed
  FROM entries e
  LEFT JOIN companies c ON c.folded = lower(trim(e.r.company.name, E' \t\n\x0b\f\r'))
  LEFT JOIN backers b ON b.permalink = c.permalink AND b.kind = e.kind AND b.investor = e.investor
    AND b.year IS NOT DISTINCT FROM e.r.funded_year AND b.amount IS NOT DISTINCT FROM trunc(e.r.raised_amount)
),
counted AS (
  SELECT investor, kind, place, count(company) AS candidates, count(*) FILTER (confirmed) AS sure,
         min(company) FILTER (confirmed) AS backed, min(company) AS named
  FROM candidates GROUP BY ALL
)
SELECT investor, kind AS investor_type, CAST(place AS INTEGER) AS entry_index, candidates,
       CASE WHEN candidates = 0 THEN 'none' WHEN sure = 1 THEN 'round'
            WHEN sure = 0 AND candidates = 1 THEN 'name' ELSE 'ambiguous' END AS match,
       CASE WHEN sure = 1 THEN backed WHEN sure = 0 AND candidates = 1 THEN named END AS company
FROM counted
