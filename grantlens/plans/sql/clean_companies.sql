SELECT company_id, name, assignee_type, country FROM companies
