-- Fewest shared-investor steps from any seed company, with the smallest seed at that distance.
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
), seeds AS (
  SELECT DISTINCT trim(permalink) AS s FROM seed_lists
  WHERE trim(permalink) IN (SELECT permalink FROM company_docs)
), bfs(node, hops, via) USING KEY (node) AS (
  SELECT s, 0, s FROM seeds
  UNION
  SELECT adj.b, min(bfs.hops) + 1, min(bfs.via)
  FROM bfs JOIN adj ON adj.a = bfs.node
  WHERE adj.b NOT IN (SELECT node FROM recurring.bfs)
  GROUP BY adj.b
)
SELECT node AS permalink, CAST(hops AS INTEGER) AS hops, via AS via_seed FROM bfs
