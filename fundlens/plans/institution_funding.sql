-- Per institution: person investors who studied there, degree entries, combined portfolio totals.
WITH pcur AS (
  SELECT * FROM person_docs
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1
), ptot AS (
  SELECT permalink, sum(CAST(trunc(e['funding_round']['raised_amount']) AS BIGINT)) AS tot
  FROM (SELECT permalink, unnest(investments) AS e FROM pcur) GROUP BY 1
), deg AS (
  SELECT permalink, lower(trim(d['institution'])) AS inst FROM (SELECT permalink, unnest(degrees) AS d FROM pcur)
), per AS (
  SELECT inst, permalink, count(*) AS degrees FROM deg WHERE inst IS NOT NULL AND inst <> '' GROUP BY 1, 2
)
SELECT inst AS institution, count(*) AS persons, CAST(sum(degrees) AS BIGINT) AS degrees,
       CAST(sum(tot) AS BIGINT) AS portfolio_total
FROM per LEFT JOIN ptot USING (permalink) GROUP BY 1
