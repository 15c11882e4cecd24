-- The 20 descriptions that suit each query best, every text scored.
WITH texts AS (
  SELECT 'company' AS kind, permalink, description FROM (
    SELECT * FROM company_docs QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1)
  UNION ALL
  SELECT 'financial-organization', permalink, description FROM (
    SELECT * FROM finorg_docs QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1)
), split AS (
  SELECT kind, permalink, regexp_extract_all(lower(description), '[\p{L}\p{Nd}]+') AS words FROM texts
), filled AS (SELECT *, len(words) AS length FROM split WHERE len(words) > 0),
queries AS (
  SELECT query, unnest(string_split(query, ' ')) AS word
  FROM (VALUES ('solar energy storage'), ('mobile payments'), ('health data analytics')) AS q(query)
), hits AS (
  SELECT query, word, kind, permalink, length, len(list_filter(words, lambda w: w = word)) AS f
  FROM queries, filled WHERE list_contains(words, word)
), scored AS (
  SELECT query, kind, permalink, round(sum(
      ln(1 + ((SELECT count(*) FROM filled) - n + 0.5) / (n + 0.5)) * 2.2 * f
      / (f + 1.2 * (0.25 + 0.75 * length / (SELECT avg(length) FROM filled)))), 6) AS score
  FROM (SELECT *, count(*) OVER (PARTITION BY query, word) AS n FROM hits) GROUP BY ALL
)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, kind, permalink) AS INTEGER) AS rank,
       kind, permalink, score
FROM scored QUALIFY rank <= 20
