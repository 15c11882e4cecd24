-- Sizes of each company's round, investment and portfolio lists.
WITH cur AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
)
SELECT permalink, CAST(coalesce(len(funding_rounds), 0) AS INTEGER) AS rounds, funding_rounds IS NULL AS rounds_null,
       CAST(coalesce(list_sum(list_transform(funding_rounds, lambda r: coalesce(len(r.investments), 0))), 0) AS INTEGER) AS investments,
       CAST(coalesce(len(list_filter(funding_rounds, lambda r: coalesce(len(r.investments), 0) > 0)), 0) AS INTEGER) AS rounds_with_investors,
       CAST(coalesce(len(investments), 0) AS INTEGER) AS portfolio
FROM cur
