WITH counted AS (
  SELECT i.inventor_id, p.year, i.location_id, count(DISTINCT i.patent_id) AS n
  FROM raw_inventor i
  JOIN patents p ON p.patent_id = i.patent_id
  JOIN raw_location l ON l.location_id = i.location_id
  WHERE i.inventor_id IS NOT NULL AND p.year IS NOT NULL
  GROUP BY i.inventor_id, p.year, i.location_id
),
placed AS (
  SELECT inventor_id, year, location_id FROM (
    SELECT *, row_number() OVER (PARTITION BY inventor_id, year ORDER BY n DESC, location_id) AS rn FROM counted
  ) WHERE rn = 1
),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY inventor_id ORDER BY year)
          - row_number() OVER (PARTITION BY inventor_id, location_id ORDER BY year) AS run
  FROM placed
),
stays AS (
  SELECT inventor_id, location_id, run, min(year) AS first_year, max(year) AS last_year
  FROM runs GROUP BY inventor_id, location_id, run
)
SELECT s.inventor_id, CAST(row_number() OVER (PARTITION BY s.inventor_id ORDER BY s.first_year) AS INTEGER) AS stay,
  s.location_id, l.city, l.state, l.country, s.first_year, s.last_year
FROM stays s JOIN raw_location l ON l.location_id = s.location_id
