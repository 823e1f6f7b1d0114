WITH d AS (
  SELECT c.name, p.year
  FROM patent_companies pc
  JOIN patents p ON p.patent_id = pc.patent_id
  JOIN companies c ON c.company_id = pc.company_id
  WHERE c.name IS NOT NULL AND p.year IS NOT NULL
),
g AS (
  SELECT name, count(*) FILTER (WHERE year >= 2015) AS recent_patents,
         count(*) FILTER (WHERE year BETWEEN 2000 AND 2014) AS historical_patents
  FROM d GROUP BY name
)
SELECT name, recent_patents, historical_patents,
       round_even(CAST(recent_patents AS DOUBLE) / CAST(greatest(historical_patents, 1) AS DOUBLE) * 100.0, 0) / 100.0
         AS velocity_ratio
FROM g
WHERE recent_patents >= 50
ORDER BY velocity_ratio DESC, name
LIMIT 20
