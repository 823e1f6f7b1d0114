WITH cs AS (
  SELECT i.country, pc.technology_area, count(*) AS patents
  FROM patent_inventors pi
  JOIN inventors i ON i.inventor_id = pi.inventor_id
  JOIN primary_classification pc ON pc.patent_id = pi.patent_id
  WHERE pi.inventor_sequence = 0 AND i.country IN ('US', 'CN', 'JP', 'KR', 'DE', 'GB', 'FR', 'TW')
  GROUP BY i.country, pc.technology_area
),
cc AS (SELECT DISTINCT country FROM cs),
aa AS (SELECT DISTINCT technology_area FROM cs)
SELECT cc.country, aa.technology_area, coalesce(cs.patents, 0) AS patents
FROM cc CROSS JOIN aa
LEFT JOIN cs ON cs.country = cc.country AND cs.technology_area = aa.technology_area
ORDER BY cc.country, aa.technology_area
