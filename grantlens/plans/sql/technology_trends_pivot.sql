WITH tt AS (
  SELECT p.year, pc.technology_area, count(*) AS patent_count
  FROM primary_classification pc JOIN patents p ON p.patent_id = pc.patent_id
  WHERE p.year BETWEEN 1976 AND 2025
  GROUP BY p.year, pc.technology_area
),
chosen AS (
  SELECT technology_area FROM tt GROUP BY technology_area ORDER BY sum(patent_count) DESC, technology_area LIMIT 6
),
yrs AS (SELECT DISTINCT year FROM tt WHERE year BETWEEN 2000 AND 2025)
SELECT y.year, c.technology_area, coalesce(tt.patent_count, 0) AS patent_count
FROM yrs y CROSS JOIN chosen c
LEFT JOIN tt ON tt.year = y.year AND tt.technology_area = c.technology_area
ORDER BY y.year, c.technology_area
