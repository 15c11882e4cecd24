WITH latest AS (
  SELECT * FROM round_docs QUALIFY row_number() OVER (PARTITION BY round_id ORDER BY fetched_at DESC) = 1
),
entries AS (
  SELECT round_id, company_permalink, funded_year, raised_amount, unnest(participations) AS p FROM latest
),
listed AS (SELECT DISTINCT round_id FROM entries WHERE p.amount IS NOT NULL)
SELECT round_id, p.permalink AS investor, any_value(company_permalink) AS company_permalink,
       any_value(funded_year) AS funded_year, sum(p.amount) AS amount,
       CAST(sum(p.amount) AS DOUBLE) / nullif(CAST(any_value(raised_amount) AS DOUBLE), 0) AS share
FROM entries SEMI JOIN listed USING (round_id)
WHERE p.permalink <> ''
GROUP BY round_id, p.permalink
