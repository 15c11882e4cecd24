WITH latest AS (
  SELECT * FROM round_docs QUALIFY row_number() OVER (PARTITION BY round_id ORDER BY fetched_at DESC) = 1
),
funded AS (
  SELECT DISTINCT company_permalink AS company, make_date(funded_year, funded_month, 1) AS month
  FROM latest WHERE funded_year IS NOT NULL AND funded_month BETWEEN 1 AND 12
    AND (funded_year, funded_month) <= (2013, 12)
),
waits AS (
  SELECT a.company, a.month,
         (SELECT count(*) FROM funded b WHERE b.company = a.company AND b.month <= a.month) AS round_number,
         (SELECT min(b.month) FROM funded b WHERE b.company = a.company AND b.month > a.month) AS next_month
  FROM funded a
),
lengths AS (
  SELECT round_number, next_month IS NOT NULL AS ended,
         date_diff('month', month, coalesce(next_month, DATE '2013-12-01')) AS months
  FROM waits
),
ended AS (SELECT round_number, months, count(*) AS raised FROM lengths WHERE ended GROUP BY ALL),
risk AS (
  SELECT e.round_number, e.months, e.raised, count(*) AS at_risk
  FROM ended e JOIN lengths l ON l.round_number = e.round_number AND l.months >= e.months GROUP BY ALL
)
SELECT CAST(round_number AS INTEGER) AS round_number, CAST(months AS INTEGER) AS months, at_risk, raised,
       product(1 - raised / at_risk) OVER (PARTITION BY round_number ORDER BY months) AS still_waiting
FROM risk
