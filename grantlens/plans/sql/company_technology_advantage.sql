WITH per_area AS (
  SELECT l.company_id, p.technology_area, count(DISTINCT l.patent_id) AS patents
  FROM patent_companies l JOIN primary_classification p ON p.patent_id = l.patent_id
  GROUP BY l.company_id, p.technology_area
),
totals AS (SELECT company_id, sum(patents) AS total FROM per_area GROUP BY company_id),
world AS (
  SELECT technology_area, count(*) / CAST((SELECT count(*) FROM primary_classification) AS DOUBLE) AS share
  FROM primary_classification GROUP BY technology_area
)
SELECT a.company_id, c.name, a.technology_area, a.patents,
  a.patents / CAST(t.total AS DOUBLE) AS company_share,
  a.patents / CAST(t.total AS DOUBLE) / w.share AS advantage
FROM per_area a
JOIN totals t ON t.company_id = a.company_id
JOIN world w ON w.technology_area = a.technology_area
JOIN companies c ON c.company_id = a.company_id
