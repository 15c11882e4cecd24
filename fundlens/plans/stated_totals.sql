-- Each company's profile total text parsed into a currency sign and a whole-unit amount.
WITH cur AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), parsed AS (
  SELECT permalink, total_money_raised, trim(total_money_raised) AS t FROM cur
), m AS (
  SELECT *, regexp_full_match(t, '(C\$|\$|€|£|¥)(\d+(?:\.\d+)?)([kKmMbB]?)') AS ok FROM parsed
)
SELECT permalink, total_money_raised AS total_text,
  CASE WHEN ok THEN regexp_extract(t, '^(C\$|\$|€|£|¥)(\d+(?:\.\d+)?)([kKmMbB]?)$', 1) END AS currency,
  CASE WHEN ok THEN
    CAST(trunc(CAST(regexp_extract(t, '^(C\$|\$|€|£|¥)(\d+(?:\.\d+)?)([kKmMbB]?)$', 2) AS DECIMAL(38, 8))
      * CASE lower(regexp_extract(t, '^(C\$|\$|€|£|¥)(\d+(?:\.\d+)?)([kKmMbB]?)$', 3))
          WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 WHEN 'b' THEN 1000000000 ELSE 1 END) AS BIGINT)
  END AS amount
FROM m
