WITH ts AS (SELECT technology_area, count(*) AS patent_count FROM primary_classification GROUP BY technology_area),
r AS (SELECT *, row_number() OVER (ORDER BY patent_count DESC, technology_area) AS pos FROM ts),
s AS (
  SELECT technology_area AS label, patent_count FROM r WHERE pos <= 8
  UNION ALL
  SELECT 'Others', CAST(sum(patent_count) AS BIGINT) FROM r WHERE pos > 8 HAVING sum(patent_count) > 0
)
SELECT label, patent_count, 100.0 * CAST(patent_count AS DOUBLE) / CAST(sum(patent_count) OVER () AS DOUBLE) AS pct FROM s
