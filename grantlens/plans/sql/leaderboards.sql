WITH ti AS (
  SELECT c.inventor_id, i.name, c.patent_count
  FROM (SELECT inventor_id, count(*) AS patent_count FROM patent_inventors GROUP BY inventor_id) c
  JOIN inventors i ON i.inventor_id = c.inventor_id
  WHERE i.name IS NOT NULL AND i.country IS NOT NULL
  ORDER BY c.patent_count DESC, c.inventor_id LIMIT 10
),
tco AS (
  SELECT c.company_id, o.name, c.patent_count
  FROM (SELECT company_id, count(*) AS patent_count FROM patent_companies GROUP BY company_id) c
  JOIN companies o ON o.company_id = c.company_id
  WHERE o.name IS NOT NULL AND o.country IS NOT NULL
  ORDER BY c.patent_count DESC, c.company_id LIMIT 10
),
tc AS (
  SELECT i.country, count(DISTINCT pi.patent_id) AS patent_count
  FROM patent_inventors pi JOIN inventors i ON i.inventor_id = pi.inventor_id
  WHERE i.country IS NOT NULL AND i.country <> '' AND pi.patent_id IS NOT NULL
  GROUP BY i.country ORDER BY patent_count DESC, i.country LIMIT 10
),
d AS (
  SELECT c.name, p.year
  FROM patent_companies pc JOIN patents p ON p.patent_id = pc.patent_id JOIN companies c ON c.company_id = pc.company_id
  WHERE c.name IS NOT NULL AND p.year IS NOT NULL
),
g AS (
  SELECT name, count(*) FILTER (WHERE year >= 2015) AS recent_patents,
         count(*) FILTER (WHERE year BETWEEN 2000 AND 2014) AS historical_patents
  FROM d GROUP BY name
),
v AS (
  SELECT name,
         round_even(CAST(recent_patents AS DOUBLE) / CAST(greatest(historical_patents, 1) AS DOUBLE) * 100.0, 0) / 100.0
           AS velocity_ratio
  FROM g WHERE recent_patents >= 50 ORDER BY velocity_ratio DESC, name LIMIT 5
)
SELECT 'inventors' AS board, CAST(row_number() OVER (ORDER BY patent_count DESC, inventor_id) AS INTEGER) AS position,
       coalesce(NULLIF(substr(name, 1, 35), ''), 'Unknown') AS label, CAST(patent_count AS DOUBLE) AS value FROM ti
UNION ALL
SELECT 'companies', CAST(row_number() OVER (ORDER BY patent_count DESC, company_id) AS INTEGER),
       coalesce(NULLIF(substr(name, 1, 40), ''), 'Unknown'), CAST(patent_count AS DOUBLE) FROM tco
UNION ALL
SELECT 'countries', CAST(row_number() OVER (ORDER BY patent_count DESC, country) AS INTEGER),
       country, CAST(patent_count AS DOUBLE) FROM tc
UNION ALL
SELECT 'velocity', CAST(row_number() OVER (ORDER BY velocity_ratio DESC, name) AS INTEGER),
       coalesce(NULLIF(substr(name, 1, 40), ''), 'Unknown'), velocity_ratio FROM v
