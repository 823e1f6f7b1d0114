SELECT
  (SELECT count(*) FROM patents) AS total_patents,
  (SELECT count(*) FROM inventors) AS total_inventors,
  (SELECT count(*) FROM companies) AS total_companies,
  (SELECT count(*) FROM cpc_classifications) AS total_cpc_records,
  (SELECT min(year) FROM patents WHERE year BETWEEN 1976 AND 2025) AS first_year,
  (SELECT max(year) FROM patents WHERE year BETWEEN 1976 AND 2025) AS last_year
