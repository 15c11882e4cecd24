-- The first listed round of each company and its first listed investor.
WITH cur AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
)
SELECT permalink, CAST(trunc(funding_rounds[1]['raised_amount']) AS BIGINT) AS raised_amount,
       funding_rounds[1]['funded_year'] AS funded_year,
       coalesce(funding_rounds[1]['investments'][1]['person']['permalink'],
                funding_rounds[1]['investments'][1]['company']['permalink'],
                funding_rounds[1]['investments'][1]['financial_org']['permalink']) AS first_investor
FROM cur WHERE len(funding_rounds) > 0
