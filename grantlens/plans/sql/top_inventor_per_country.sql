WITH c AS (
  SELECT pi.inventor_id, i.name, i.country, count(*) AS n
  FROM patent_inventors pi JOIN inventors i ON i.inventor_id = pi.inventor_id
  WHERE i.name IS NOT NULL AND i.country IS NOT NULL
  GROUP BY pi.inventor_id, i.name, i.country
),
t AS (SELECT country, CAST(sum(n) AS BIGINT) AS country_total FROM c GROUP BY country),
w AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY n DESC, inventor_id) AS rn FROM c)
SELECT w.inventor_id, w.name AS top_inventor, w.country, w.n AS inventor_patents, t.country_total
FROM w JOIN t ON t.country = w.country
WHERE w.rn = 1
ORDER BY t.country_total DESC, w.country
LIMIT 20
