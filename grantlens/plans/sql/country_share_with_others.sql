WITH tc AS (
  SELECT i.country, count(DISTINCT pi.patent_id) AS patent_count
  FROM patent_inventors pi JOIN inventors i ON i.inventor_id = pi.inventor_id
  WHERE i.country IS NOT NULL AND i.country <> '' AND pi.patent_id IS NOT NULL
  GROUP BY i.country ORDER BY patent_count DESC, i.country LIMIT 30
),
r AS (SELECT *, row_number() OVER (ORDER BY patent_count DESC, country) AS pos FROM tc),
s AS (
  SELECT country AS label, patent_count FROM r WHERE pos <= 10
  UNION ALL
  SELECT 'Others', CAST(sum(patent_count) AS BIGINT) FROM r WHERE pos > 10 HAVING sum(patent_count) > 0
)
SELECT label, patent_count, 100.0 * CAST(patent_count AS DOUBLE) / CAST(sum(patent_count) OVER () AS DOUBLE) AS pct FROM s
