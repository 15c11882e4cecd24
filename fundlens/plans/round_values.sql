-- Every round in dollars, at the rate of its year or the latest earlier one.
WITH cur AS (
  SELECT * FROM round_docs QUALIFY row_number() OVER (PARTITION BY round_id ORDER BY fetched_at DESC) = 1
), rates AS (SELECT DISTINCT currency, year, dollars_per_unit FROM fx_rates)
SELECT round_id, company_permalink, funded_year, cur.currency, raised_amount, r.year AS rate_year,
       CAST(trunc(CAST(raised_amount AS DECIMAL(24, 2)) * dollars_per_unit) AS BIGINT) AS dollars
FROM cur ASOF LEFT JOIN rates r ON cur.currency = r.currency AND cur.funded_year >= r.year
