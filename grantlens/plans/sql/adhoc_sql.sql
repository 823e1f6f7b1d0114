SELECT i.country, CAST(floor(p.year / 10) * 10 AS INT) AS decade,
       count(*) AS links, count(DISTINCT pi.patent_id) AS patents
FROM patent_inventors pi
JOIN inventors i ON i.inventor_id = pi.inventor_id
JOIN patents p ON p.patent_id = pi.patent_id
WHERE i.country IS NOT NULL AND p.year IS NOT NULL
GROUP BY i.country, CAST(floor(p.year / 10) * 10 AS INT)
