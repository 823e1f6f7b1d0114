SELECT patent_id, title, abstract, filing_date, grant_date, year, patent_type, num_claims FROM patents
