SELECT technology_area, count(*) AS patent_count
FROM primary_classification GROUP BY technology_area ORDER BY patent_count DESC, technology_area
