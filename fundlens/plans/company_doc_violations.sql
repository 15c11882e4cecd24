-- Rule violations per distinct company document row, with the number of offending elements.
WITH d AS (
  SELECT * FROM company_docs QUALIFY row_number() OVER (PARTITION BY permalink, fetched_at) = 1
), v AS (
  SELECT permalink, fetched_at, 'no_name' AS rule, CASE WHEN name IS NULL OR regexp_full_match(name, '\s*') THEN 1 ELSE 0 END AS cnt FROM d
  UNION ALL SELECT permalink, fetched_at, 'bad_founded_month',
    CASE WHEN founded_month IS NOT NULL AND founded_month NOT BETWEEN 1 AND 12 THEN 1 ELSE 0 END FROM d
  UNION ALL SELECT permalink, fetched_at, 'bad_founded_day',
    CASE WHEN founded_day IS NOT NULL AND founded_day NOT BETWEEN 1 AND 31 THEN 1 ELSE 0 END FROM d
  UNION ALL SELECT permalink, fetched_at, 'future_founding', CASE WHEN founded_year > 2014 THEN 1 ELSE 0 END FROM d
  UNION ALL SELECT permalink, fetched_at, 'null_round_amount',
    coalesce(len(list_filter(funding_rounds, lambda r: r.raised_amount IS NULL)), 0) FROM d
  UNION ALL SELECT permalink, fetched_at, 'null_round_year',
    coalesce(len(list_filter(funding_rounds, lambda r: r.funded_year IS NULL)), 0) FROM d
  UNION ALL SELECT permalink, fetched_at, 'round_without_investor',
    coalesce(len(list_filter(funding_rounds, lambda r: coalesce(len(r.investments), 0) = 0)), 0) FROM d
  UNION ALL SELECT permalink, fetched_at, 'investment_without_key',
    coalesce(list_sum(list_transform(funding_rounds, lambda r: coalesce(len(list_filter(r.investments,
      lambda i: coalesce(i['person']['permalink'], i['company']['permalink'], i['financial_org']['permalink']) IS NULL)), 0))), 0)
    FROM d
)
SELECT permalink, timezone('UTC', fetched_at) AS fetched_at, rule, CAST(cnt AS INTEGER) AS count FROM v WHERE cnt > 0
