WITH people AS (
  SELECT l.patent_id, l.inventor_id, i.name, i.country, min(l.inventor_sequence) AS sequence
  FROM patent_inventors l JOIN inventors i ON i.inventor_id = l.inventor_id
  WHERE l.patent_id IS NOT NULL GROUP BY ALL
),
owners AS (
  SELECT l.patent_id, l.company_id, c.name, c.country, min(l.assignee_sequence) AS sequence
  FROM patent_companies l JOIN companies c ON c.company_id = l.company_id
  WHERE l.patent_id IS NOT NULL GROUP BY ALL
),
codes AS (
  SELECT patent_id, cpc_group, min(cpc_sequence) AS sequence FROM cpc_classifications WHERE cpc_group IS NOT NULL GROUP BY ALL
),
people_of AS (
  SELECT patent_id, list({'inventor_id': inventor_id, 'name': name, 'country': country, 'sequence': sequence}
    ORDER BY sequence NULLS LAST, inventor_id) AS inventors FROM people GROUP BY patent_id
),
owners_of AS (
  SELECT patent_id, list({'company_id': company_id, 'name': name, 'country': country, 'sequence': sequence}
    ORDER BY sequence NULLS LAST, company_id) AS companies FROM owners GROUP BY patent_id
),
codes_of AS (
  SELECT patent_id, list({'cpc_group': cpc_group, 'sequence': sequence} ORDER BY sequence NULLS LAST, cpc_group) AS classifications
  FROM codes GROUP BY patent_id
)
SELECT p.*, a.technology_area AS primary_area, coalesce(i.inventors, []) AS inventors, coalesce(c.companies, []) AS companies,
  coalesce(k.classifications, []) AS classifications
FROM patents p
LEFT JOIN primary_classification a ON a.patent_id = p.patent_id
LEFT JOIN people_of i ON i.patent_id = p.patent_id
LEFT JOIN owners_of c ON c.patent_id = p.patent_id
LEFT JOIN codes_of k ON k.patent_id = p.patent_id
