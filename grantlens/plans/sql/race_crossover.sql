WITH race AS (
  SELECT p.year, i.country, count(DISTINCT pi.patent_id) AS patent_count
  FROM patent_inventors pi
  JOIN inventors i ON i.inventor_id = pi.inventor_id
  JOIN patents p ON p.patent_id = pi.patent_id
  WHERE i.country IN ('US', 'CN') AND p.year >= 1990
  GROUP BY p.year, i.country
)
SELECT u.year, u.patent_count AS us_patents, c.patent_count AS cn_patents
FROM race u JOIN race c ON c.year = u.year AND u.country = 'US' AND c.country = 'CN'
WHERE c.patent_count >= u.patent_count
ORDER BY u.year
LIMIT 1
