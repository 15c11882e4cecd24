WITH latest AS (
  SELECT * FROM round_docs QUALIFY row_number() OVER (PARTITION BY round_id ORDER BY fetched_at DESC) = 1
),
entries AS (
  SELECT round_id, raised_amount, currency, funded_year, unnest(participations) AS p FROM latest
),
valued AS (
  SELECT e.round_id, e.p.permalink AS investor,
         CAST(e.p.amount AS DECIMAL(30, 2)) * r.dollars_per_unit AS dollars,
         CAST(e.raised_amount AS DECIMAL(30, 2)) * r.dollars_per_unit AS round_dollars
  FROM entries e
  LEFT JOIN (SELECT DISTINCT currency, year, dollars_per_unit FROM fx_rates) r
    ON r.currency = e.currency AND r.year = e.funded_year
  WHERE e.p.permalink <> ''
),
joined AS (
  SELECT investor, count(*) AS rounds, sum(round_dollars) AS dollars
  FROM (SELECT DISTINCT investor, round_id, round_dollars FROM valued) GROUP BY investor
),
own AS (
  SELECT investor, sum(dollars) AS dollars, count(*) - count(dollars) AS unknown_amounts FROM valued GROUP BY investor
)
SELECT investor, rounds, CAST(trunc(own.dollars) AS BIGINT) AS own_dollars,
       CAST(trunc(joined.dollars) AS BIGINT) AS joined_dollars, unknown_amounts
FROM own JOIN joined USING (investor)
