WITH used AS (
  SELECT DISTINCT c.patent_id, c.cpc_subclass AS s, p.year >= 2015 AS recent
  FROM cpc_classifications c JOIN patents p ON p.patent_id = c.patent_id
  WHERE c.cpc_subclass IS NOT NULL AND p.year >= 2000
),
totals AS (
  SELECT count(DISTINCT patent_id) FILTER (WHERE NOT recent) AS h, count(DISTINCT patent_id) FILTER (WHERE recent) AS r FROM used
),
single AS (
  SELECT s, count(*) FILTER (WHERE NOT recent) AS h, count(*) FILTER (WHERE recent) AS r FROM used GROUP BY s
),
pairs AS (
  SELECT a.s AS subclass_a, b.s AS subclass_b, count(*) FILTER (WHERE NOT a.recent) AS h, count(*) FILTER (WHERE a.recent) AS r
  FROM used a JOIN used b ON b.patent_id = a.patent_id AND b.s > a.s
  GROUP BY a.s, b.s
)
SELECT subclass_a, subclass_b, p.h AS historical_patents, p.r AS recent_patents,
  p.h * CAST(t.h AS DOUBLE) / nullif(a.h * b.h, 0) AS historical_lift,
  p.r * CAST(t.r AS DOUBLE) / nullif(a.r * b.r, 0) AS recent_lift
FROM pairs p JOIN single a ON a.s = p.subclass_a JOIN single b ON b.s = p.subclass_b, totals t
