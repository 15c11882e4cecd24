-- Round investments of current company documents in the legacy cell format (non-ASCII as \uXXXX).
WITH cur AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), rounds AS (
  SELECT permalink, unnest(funding_rounds) AS r, generate_subscripts(funding_rounds, 1) - 1 AS round_index FROM cur
), inv AS (
  SELECT permalink, round_index, r.raised_amount AS amt, r.funded_year AS fy, unnest(r.investments) AS i,
         generate_subscripts(r.investments, 1) - 1 AS investment_index
  FROM rounds
)
SELECT array_to_string(list_transform(string_split(to_json([permalink]), ''), lambda ch: CASE WHEN unicode(ch) < 128 THEN ch WHEN unicode(ch) < 65536 THEN '\u' || lpad(lower(hex(unicode(ch))), 4, '0') ELSE '\u' || lower(hex(55296 + ((unicode(ch) - 65536) >> 10))) || '\u' || lower(hex(56320 + ((unicode(ch) - 65536) & 1023))) END), '') AS permalink,
       CAST(round_index AS INTEGER) AS round_index,
       CAST(investment_index AS INTEGER) AS investment_index,
       CASE WHEN amt IS NULL THEN '[null]'
            WHEN amt = trunc(amt) THEN '[' || CAST(CAST(amt AS DECIMAL(30, 0)) AS VARCHAR) || ']'
            ELSE '[' || CAST(amt AS VARCHAR) || ']' END AS raised_amount,
       CASE WHEN fy IS NULL THEN '[null]' ELSE '[' || CAST(fy AS VARCHAR) || ']' END AS funded_year,
       CASE WHEN i['person'] IS NULL THEN 'false' ELSE array_to_string(list_transform(string_split(to_json([i['person']['permalink']]), ''), lambda ch: CASE WHEN unicode(ch) < 128 THEN ch WHEN unicode(ch) < 65536 THEN '\u' || lpad(lower(hex(unicode(ch))), 4, '0') ELSE '\u' || lower(hex(55296 + ((unicode(ch) - 65536) >> 10))) || '\u' || lower(hex(56320 + ((unicode(ch) - 65536) & 1023))) END), '') END AS person_permalink,
       CASE WHEN i['company'] IS NULL THEN 'false' ELSE array_to_string(list_transform(string_split(to_json([i['company']['permalink']]), ''), lambda ch: CASE WHEN unicode(ch) < 128 THEN ch WHEN unicode(ch) < 65536 THEN '\u' || lpad(lower(hex(unicode(ch))), 4, '0') ELSE '\u' || lower(hex(55296 + ((unicode(ch) - 65536) >> 10))) || '\u' || lower(hex(56320 + ((unicode(ch) - 65536) & 1023))) END), '') END AS comp_permalink,
       CASE WHEN i['financial_org'] IS NULL THEN 'false' ELSE array_to_string(list_transform(string_split(to_json([i['financial_org']['permalink']]), ''), lambda ch: CASE WHEN unicode(ch) < 128 THEN ch WHEN unicode(ch) < 65536 THEN '\u' || lpad(lower(hex(unicode(ch))), 4, '0') ELSE '\u' || lower(hex(55296 + ((unicode(ch) - 65536) >> 10))) || '\u' || lower(hex(56320 + ((unicode(ch) - 65536) & 1023))) END), '') END AS fin_permalink
FROM inv
