SELECT i.country, pc.technology_area, count(*) AS patents
FROM patent_inventors pi
JOIN inventors i ON i.inventor_id = pi.inventor_id
JOIN primary_classification pc ON pc.patent_id = pi.patent_id
WHERE pi.inventor_sequence = 0 AND i.country IN ('US', 'CN', 'JP', 'KR', 'DE', 'GB', 'FR', 'TW')
GROUP BY i.country, pc.technology_area
ORDER BY i.country, pc.technology_area
