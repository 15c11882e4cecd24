-- Investors by year of first dated round: per cohort and round year, active investors, participations, money joined.
WITH cur AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), rounds AS (
  SELECT permalink, unnest(funding_rounds) AS r, generate_subscripts(funding_rounds, 1) - 1 AS round_index FROM cur
), inv AS (
  SELECT permalink, round_index, r.funded_year AS fy, CAST(trunc(r.raised_amount) AS BIGINT) AS amt,
         unnest(r.investments) AS i
  FROM rounds
), ri AS (
  SELECT DISTINCT permalink, round_index,
         coalesce(i['person']['permalink'], i['company']['permalink'], i['financial_org']['permalink']) AS investor,
         amt, fy
  FROM inv
), ri2 AS (
  SELECT * FROM ri WHERE investor IS NOT NULL AND fy IS NOT NULL
), c AS (
  SELECT investor, min(fy) AS cohort_year FROM ri2 GROUP BY 1
)
SELECT c.cohort_year, ri2.fy AS year, count(DISTINCT ri2.investor) AS active_investors, count(*) AS participations,
       CAST(sum(ri2.amt) AS BIGINT) AS joined_amount
FROM ri2 JOIN c USING (investor) GROUP BY 1, 2
