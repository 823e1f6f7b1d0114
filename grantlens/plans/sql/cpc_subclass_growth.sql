WITH g AS (
  SELECT c.cpc_subclass,
         count(*) FILTER (WHERE p.year BETWEEN 2015 AND 2024) AS recent_patents,
         count(*) FILTER (WHERE p.year BETWEEN 2005 AND 2014) AS base_patents
  FROM primary_classification c
  JOIN patents p ON p.patent_id = c.patent_id
  WHERE c.cpc_subclass IS NOT NULL AND p.year BETWEEN 2005 AND 2024
  GROUP BY c.cpc_subclass
)
SELECT cpc_subclass, recent_patents, base_patents,
       round_even(CAST(recent_patents AS DOUBLE) / CAST(greatest(base_patents, 1) AS DOUBLE) * 100.0, 0) / 100.0
         AS growth_ratio
FROM g
WHERE recent_patents >= 5
ORDER BY growth_ratio DESC, cpc_subclass
LIMIT 20
