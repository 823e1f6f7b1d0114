SELECT p.year, pc.technology_area, count(*) AS patent_count
FROM primary_classification pc JOIN patents p ON p.patent_id = pc.patent_id
WHERE p.year BETWEEN 1976 AND 2025
GROUP BY p.year, pc.technology_area
ORDER BY p.year, pc.technology_area
