SELECT p.patent_id, p.title, p.year, i.name AS inventor_name, i.country AS inventor_country, c.name AS company_name
FROM patents p
LEFT JOIN (SELECT patent_id, inventor_id FROM patent_inventors WHERE inventor_sequence = 0) li ON li.patent_id = p.patent_id
LEFT JOIN inventors i ON i.inventor_id = li.inventor_id
LEFT JOIN (SELECT patent_id, company_id FROM patent_companies WHERE assignee_sequence = 0) lc ON lc.patent_id = p.patent_id
LEFT JOIN companies c ON c.company_id = lc.company_id
ORDER BY p.patent_id NULLS FIRST, li.inventor_id NULLS FIRST, lc.company_id NULLS FIRST
LIMIT 1000
