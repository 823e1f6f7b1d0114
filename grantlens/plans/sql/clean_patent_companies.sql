SELECT patent_id, company_id, assignee_sequence FROM patent_companies
