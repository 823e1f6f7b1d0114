SELECT p.year, i.country, count(DISTINCT pi.patent_id) AS patent_count
FROM patent_inventors pi
JOIN inventors i ON i.inventor_id = pi.inventor_id
JOIN patents p ON p.patent_id = pi.patent_id
WHERE i.country IN ('US', 'CN') AND p.year >= 1990
GROUP BY p.year, i.country
ORDER BY p.year, i.country
