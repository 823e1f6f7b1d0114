SELECT year, count(*) AS patent_count FROM patents WHERE year BETWEEN 2000 AND 2025 GROUP BY year ORDER BY year
