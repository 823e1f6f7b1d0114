SELECT p.year, c.assignee_type, count(DISTINCT pc.patent_id) AS patent_count
FROM patent_companies pc
JOIN companies c ON c.company_id = pc.company_id
JOIN patents p ON p.patent_id = pc.patent_id
WHERE c.assignee_type IS NOT NULL AND p.year BETWEEN 1976 AND 2025
GROUP BY p.year, c.assignee_type
ORDER BY p.year, c.assignee_type
