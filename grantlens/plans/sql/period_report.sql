WITH granted AS (SELECT patent_id FROM patents WHERE year BETWEEN 2000 AND 2025),
counts AS (
  SELECT 'inventors' AS board, i.inventor_id AS id, i.name AS label, count(*) AS patent_count
  FROM patent_inventors l JOIN granted USING (patent_id) JOIN inventors i USING (inventor_id)
  WHERE i.name IS NOT NULL AND i.country IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'companies', c.company_id, c.name, count(*)
  FROM patent_companies l JOIN granted USING (patent_id) JOIN companies c USING (company_id)
  WHERE c.name IS NOT NULL AND c.country IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'countries', i.country, i.country, count(DISTINCT l.patent_id)
  FROM patent_inventors l JOIN granted USING (patent_id) JOIN inventors i USING (inventor_id)
  WHERE i.country IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'technology_areas', technology_area, technology_area, count(*)
  FROM primary_classification JOIN granted USING (patent_id) GROUP BY ALL
),
placed AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY board ORDER BY patent_count DESC, id) AS INTEGER) AS position FROM counts
)
SELECT board, position, id, label, patent_count FROM placed WHERE position <= 15
