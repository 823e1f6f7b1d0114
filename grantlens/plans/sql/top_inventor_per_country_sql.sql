WITH c AS (
  SELECT pi.inventor_id, i.name, i.country, count(*) AS n
  FROM patent_inventors pi JOIN inventors i ON i.inventor_id = pi.inventor_id
  WHERE i.country IS NOT NULL
  GROUP BY pi.inventor_id, i.name, i.country
),
t AS (SELECT country, CAST(sum(n) AS BIGINT) AS country_total, max(n) AS best FROM c GROUP BY country)
SELECT c.country, t.country_total, c.name AS top_inventor, c.n AS inventor_patents
FROM c JOIN t ON t.country = c.country AND c.n = t.best
ORDER BY t.country_total DESC, c.country, c.name NULLS FIRST
LIMIT 20
