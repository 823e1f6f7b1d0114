WITH application_dates AS (
  SELECT *, regexp_full_match(filing_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
    AND coalesce(CAST(try_strptime(filing_date, '%Y-%m-%d') AS DATE) BETWEEN DATE '1677-09-22' AND DATE '2262-04-11', false) AS valid
  FROM raw_application
),
patent_dates AS (
  SELECT *, regexp_full_match(patent_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
    AND coalesce(CAST(try_strptime(patent_date, '%Y-%m-%d') AS DATE) BETWEEN DATE '1677-09-22' AND DATE '2262-04-11', false) AS valid
  FROM raw_patent
),
mentions AS (
  SELECT 'g_patent_abstract' AS table_name, line_no, patent_id FROM raw_abstract
  UNION ALL SELECT 'g_application', line_no, patent_id FROM raw_application
  UNION ALL SELECT 'g_inventor_disambiguated', line_no, patent_id FROM raw_inventor
  UNION ALL SELECT 'g_assignee_disambiguated', line_no, patent_id FROM raw_assignee
  UNION ALL SELECT 'g_cpc_current', line_no, patent_id FROM raw_cpc
),
placements AS (
  SELECT 'g_inventor_disambiguated' AS table_name, line_no, location_id FROM raw_inventor
  UNION ALL SELECT 'g_assignee_disambiguated', line_no, location_id FROM raw_assignee
)
SELECT 'g_patent' AS table_name, line_no, 'missing_id' AS reason FROM raw_patent WHERE patent_id IS NULL
UNION ALL SELECT 'g_patent', line_no, 'withdrawn' FROM raw_patent WHERE withdrawn = 1
UNION ALL SELECT 'g_patent', line_no, 'superseded' FROM raw_patent
  WHERE patent_id IS NOT NULL AND withdrawn IS DISTINCT FROM 1 AND line_no NOT IN (SELECT line_no FROM first_patent)
UNION ALL SELECT 'g_patent', line_no, 'bad_date' FROM patent_dates WHERE patent_date IS NOT NULL AND NOT valid
UNION ALL SELECT 'g_application', line_no, 'bad_date' FROM application_dates WHERE filing_date IS NOT NULL AND NOT valid
UNION ALL SELECT 'g_inventor_disambiguated', line_no, 'missing_id' FROM raw_inventor WHERE inventor_id IS NULL
UNION ALL SELECT 'g_assignee_disambiguated', line_no, 'missing_id' FROM raw_assignee WHERE assignee_id IS NULL
UNION ALL SELECT 'g_cpc_current', line_no, 'missing_id' FROM raw_cpc WHERE patent_id IS NULL OR cpc_section IS NULL
UNION ALL SELECT 'g_cpc_current', line_no, 'unknown_section' FROM raw_cpc
  WHERE cpc_section NOT IN ('A', 'B', 'C', 'D', 'E', 'F', 'G', 'H', 'Y')
UNION ALL SELECT table_name, line_no, 'unknown_patent' FROM mentions
  WHERE patent_id IS NOT NULL AND patent_id NOT IN (SELECT patent_id FROM patents)
UNION ALL SELECT table_name, line_no, 'unknown_location' FROM placements
  WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM raw_location WHERE location_id IS NOT NULL)
