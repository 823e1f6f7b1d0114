WITH counts AS (SELECT inventor_id, count(*) AS patent_count FROM patent_inventors GROUP BY inventor_id)
SELECT c.inventor_id, i.name, i.country, c.patent_count
FROM counts c JOIN inventors i ON i.inventor_id = c.inventor_id
WHERE i.name IS NOT NULL AND i.country IS NOT NULL
ORDER BY c.patent_count DESC, c.inventor_id
LIMIT 20
