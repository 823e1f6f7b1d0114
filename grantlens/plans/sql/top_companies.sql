WITH counts AS (SELECT company_id, count(*) AS patent_count FROM patent_companies GROUP BY company_id)
SELECT c.company_id, o.name, o.country, c.patent_count
FROM counts c JOIN companies o ON o.company_id = c.company_id
WHERE o.name IS NOT NULL AND o.country IS NOT NULL
ORDER BY c.patent_count DESC, c.company_id
LIMIT 20
