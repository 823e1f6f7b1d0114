WITH tc AS (
  SELECT i.country, count(DISTINCT pi.patent_id) AS patent_count
  FROM patent_inventors pi JOIN inventors i ON i.inventor_id = pi.inventor_id
  WHERE i.country IS NOT NULL AND i.country <> '' AND pi.patent_id IS NOT NULL
  GROUP BY i.country ORDER BY patent_count DESC, i.country LIMIT 30
)
SELECT country, patent_count,
       round_even(CAST(patent_count AS DOUBLE) / CAST(sum(patent_count) OVER () AS DOUBLE) * 10000.0, 0) / 10000.0 AS share
FROM tc
ORDER BY patent_count DESC, country
LIMIT 10
