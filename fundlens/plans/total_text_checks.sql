-- Companies whose stated total is unparsed or differs from the sum of rounds by over 10 %.
WITH cur AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), s AS (
  SELECT permalink, total_money_raised AS total_text, trim(total_money_raised) AS t,
         coalesce(list_sum(list_transform(funding_rounds, lambda r: CAST(trunc(r.raised_amount) AS BIGINT))), 0) AS rounds_sum
  FROM cur
), p AS (
  SELECT permalink, total_text, rounds_sum,
    CASE WHEN regexp_full_match(t, '\$(\d+(?:\.\d+)?)([kKmMbB]?)') THEN
      CAST(trunc(CAST(regexp_extract(t, '^\$(\d+(?:\.\d+)?)([kKmMbB]?)$', 1) AS DECIMAL(38, 8))
        * CASE lower(regexp_extract(t, '^\$(\d+(?:\.\d+)?)([kKmMbB]?)$', 2))
            WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 WHEN 'b' THEN 1000000000 ELSE 1 END) AS BIGINT)
    END AS stated
  FROM s
), r AS (
  SELECT *, CASE WHEN stated IS NULL THEN 'unparsed'
                 WHEN abs(stated - rounds_sum) > 0.1 * greatest(stated, rounds_sum) THEN 'mismatch' END AS reason
  FROM p
)
SELECT permalink, total_text, stated, CAST(rounds_sum AS BIGINT) AS rounds_sum, reason FROM r WHERE reason IS NOT NULL
