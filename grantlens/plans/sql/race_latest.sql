WITH race AS (
  SELECT p.year, i.country, count(DISTINCT pi.patent_id) AS patent_count
  FROM patent_inventors pi
  JOIN inventors i ON i.inventor_id = pi.inventor_id
  JOIN patents p ON p.patent_id = pi.patent_id
  WHERE i.country IN ('US', 'CN') AND p.year >= 1990
  GROUP BY p.year, i.country
),
latest AS (SELECT country, max(year) AS latest_year FROM race GROUP BY country),
wanted(country) AS (VALUES ('US'), ('CN'))
SELECT w.country, l.latest_year, coalesce(r.patent_count, 0) AS patent_count
FROM wanted w
LEFT JOIN latest l ON l.country = w.country
LEFT JOIN race r ON r.country = w.country AND r.year = l.latest_year
