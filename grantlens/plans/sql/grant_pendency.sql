WITH waits AS (
  SELECT p.year, c.technology_area, CAST(p.grant_date - p.filing_date AS INTEGER) AS days
  FROM patents p JOIN primary_classification c ON c.patent_id = p.patent_id
  WHERE p.year BETWEEN 1976 AND 2025 AND p.filing_date <= p.grant_date
)
SELECT year, technology_area, count(*) AS patent_count,
  quantile_disc(days, 0.5) AS median_days, quantile_disc(days, 0.9) AS p90_days
FROM waits GROUP BY year, technology_area
