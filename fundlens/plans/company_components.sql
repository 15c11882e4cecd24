-- Per company: the smallest company key of its shared-investor component and the component's size.
WITH RECURSIVE cur AS (
  SELECT * FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), rounds AS (
  SELECT permalink, unnest(funding_rounds) AS r FROM cur
), inv AS (
  SELECT permalink, unnest(r.investments) AS i FROM rounds
), edges AS (
  SELECT DISTINCT permalink AS company,
         coalesce(i['person']['permalink'], i['company']['permalink'], i['financial_org']['permalink']) AS investor
  FROM inv
), edges2 AS (
  SELECT * FROM edges WHERE investor IS NOT NULL
), adj AS (
  SELECT DISTINCT a.company AS a, b.company AS b FROM edges2 a JOIN edges2 b USING (investor) WHERE a.company <> b.company
), cc(node, comp) USING KEY (node) AS (
  SELECT permalink, permalink FROM cur
  UNION
  SELECT adj.b, min(cc.comp)
  FROM cc JOIN adj ON adj.a = cc.node JOIN recurring.cc r ON r.node = adj.b
  GROUP BY adj.b, r.comp
  HAVING min(cc.comp) < r.comp
)
SELECT node AS permalink, comp AS component, count(*) OVER (PARTITION BY comp) AS companies FROM cc
