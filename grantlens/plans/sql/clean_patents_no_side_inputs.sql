SELECT patent_id, title, CAST(NULL AS VARCHAR) AS abstract, CAST(NULL AS DATE) AS filing_date,
       grant_date, year, patent_type, num_claims
FROM patents
