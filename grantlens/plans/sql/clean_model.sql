-- The clean relational model over the raw extracts, as common table
-- expressions: patents, inventors, patent_inventors, companies,
-- patent_companies, cpc_classifications and primary_classification.
-- Query files in this folder are appended to it.
WITH null_tokens(tok) AS (
  VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'), ('1.#IND'),
         ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null')
),
raw_patent AS (
  SELECT
    CASE WHEN patent_id IN (SELECT tok FROM null_tokens) THEN NULL ELSE patent_id END AS patent_id,
    CASE WHEN patent_type IN (SELECT tok FROM null_tokens) THEN NULL ELSE patent_type END AS patent_type,
    CASE WHEN patent_date IN (SELECT tok FROM null_tokens) THEN NULL ELSE patent_date END AS patent_date,
    CASE WHEN patent_title IN (SELECT tok FROM null_tokens) THEN NULL ELSE patent_title END AS patent_title,
    num_claims, withdrawn, line_no
  FROM g_patent
),
raw_abstract AS (
  SELECT
    CASE WHEN patent_id IN (SELECT tok FROM null_tokens) THEN NULL ELSE patent_id END AS patent_id,
    CASE WHEN patent_abstract IN (SELECT tok FROM null_tokens) THEN NULL ELSE patent_abstract END AS patent_abstract,
    line_no
  FROM g_patent_abstract
),
raw_application AS (
  SELECT
    CASE WHEN patent_id IN (SELECT tok FROM null_tokens) THEN NULL ELSE patent_id END AS patent_id,
    CASE WHEN filing_date IN (SELECT tok FROM null_tokens) THEN NULL ELSE filing_date END AS filing_date,
    line_no
  FROM g_application
),
raw_inventor AS (
  SELECT
    CASE WHEN patent_id IN (SELECT tok FROM null_tokens) THEN NULL ELSE patent_id END AS patent_id,
    inventor_sequence,
    CASE WHEN inventor_id IN (SELECT tok FROM null_tokens) THEN NULL ELSE inventor_id END AS inventor_id,
    CASE WHEN disambig_inventor_name_first IN (SELECT tok FROM null_tokens) THEN NULL
         ELSE disambig_inventor_name_first END AS name_first,
    CASE WHEN disambig_inventor_name_last IN (SELECT tok FROM null_tokens) THEN NULL
         ELSE disambig_inventor_name_last END AS name_last,
    CASE WHEN gender_code IN (SELECT tok FROM null_tokens) THEN NULL ELSE gender_code END AS gender_code,
    CASE WHEN location_id IN (SELECT tok FROM null_tokens) THEN NULL ELSE location_id END AS location_id,
    line_no
  FROM g_inventor_disambiguated
),
raw_assignee AS (
  SELECT
    CASE WHEN patent_id IN (SELECT tok FROM null_tokens) THEN NULL ELSE patent_id END AS patent_id,
    assignee_sequence,
    CASE WHEN assignee_id IN (SELECT tok FROM null_tokens) THEN NULL ELSE assignee_id END AS assignee_id,
    CASE WHEN disambig_assignee_individual_name_first IN (SELECT tok FROM null_tokens) THEN NULL
         ELSE disambig_assignee_individual_name_first END AS name_first,
    CASE WHEN disambig_assignee_individual_name_last IN (SELECT tok FROM null_tokens) THEN NULL
         ELSE disambig_assignee_individual_name_last END AS name_last,
    CASE WHEN disambig_assignee_organization IN (SELECT tok FROM null_tokens) THEN NULL
         ELSE disambig_assignee_organization END AS organization,
    assignee_type,
    CASE WHEN location_id IN (SELECT tok FROM null_tokens) THEN NULL ELSE location_id END AS location_id,
    line_no
  FROM g_assignee_disambiguated
),
raw_location AS (
  SELECT
    CASE WHEN location_id IN (SELECT tok FROM null_tokens) THEN NULL ELSE location_id END AS location_id,
    CASE WHEN disambig_city IN (SELECT tok FROM null_tokens) THEN NULL ELSE disambig_city END AS city,
    CASE WHEN disambig_state IN (SELECT tok FROM null_tokens) THEN NULL ELSE disambig_state END AS state,
    CASE WHEN disambig_country IN (SELECT tok FROM null_tokens) THEN NULL ELSE disambig_country END AS country
  FROM g_location_disambiguated
),
raw_cpc AS (
  SELECT
    CASE WHEN patent_id IN (SELECT tok FROM null_tokens) THEN NULL ELSE patent_id END AS patent_id,
    cpc_sequence,
    CASE WHEN cpc_section IN (SELECT tok FROM null_tokens) THEN NULL ELSE cpc_section END AS cpc_section,
    CASE WHEN cpc_class IN (SELECT tok FROM null_tokens) THEN NULL ELSE cpc_class END AS cpc_class,
    CASE WHEN cpc_subclass IN (SELECT tok FROM null_tokens) THEN NULL ELSE cpc_subclass END AS cpc_subclass,
    CASE WHEN cpc_group IN (SELECT tok FROM null_tokens) THEN NULL ELSE cpc_group END AS cpc_group,
    CASE WHEN cpc_type IN (SELECT tok FROM null_tokens) THEN NULL ELSE cpc_type END AS cpc_type,
    line_no
  FROM g_cpc_current
),
first_patent AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY patent_id ORDER BY line_no) AS rn
    FROM raw_patent WHERE patent_id IS NOT NULL AND withdrawn IS DISTINCT FROM 1
  ) WHERE rn = 1
),
first_abstract AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY patent_id ORDER BY line_no) AS rn
    FROM raw_abstract WHERE patent_id IS NOT NULL
  ) WHERE rn = 1
),
first_application AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY patent_id ORDER BY line_no) AS rn
    FROM raw_application WHERE patent_id IS NOT NULL
  ) WHERE rn = 1
),
dated_patent AS (
  SELECT p.*,
    CASE WHEN regexp_full_match(p.patent_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
          AND CAST(try_strptime(p.patent_date, '%Y-%m-%d') AS DATE) BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
         THEN CAST(try_strptime(p.patent_date, '%Y-%m-%d') AS DATE) END AS grant_date
  FROM first_patent p
),
patents AS (
  SELECT p.patent_id, p.patent_title AS title, a.patent_abstract AS abstract,
    CASE WHEN regexp_full_match(f.filing_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
          AND CAST(try_strptime(f.filing_date, '%Y-%m-%d') AS DATE) BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
         THEN CAST(try_strptime(f.filing_date, '%Y-%m-%d') AS DATE) END AS filing_date,
    p.grant_date, CAST(year(p.grant_date) AS INTEGER) AS year, p.patent_type, p.num_claims
  FROM dated_patent p
  LEFT JOIN first_abstract a ON a.patent_id = p.patent_id
  LEFT JOIN first_application f ON f.patent_id = p.patent_id
),
first_inventor AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY inventor_id ORDER BY line_no) AS rn
    FROM raw_inventor WHERE inventor_id IS NOT NULL
  ) WHERE rn = 1
),
inventors AS (
  SELECT i.inventor_id,
    NULLIF(regexp_replace(coalesce(i.name_first, '') || ' ' || coalesce(i.name_last, ''),
                          '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), '') AS name,
    l.country, l.city, l.state, i.gender_code
  FROM first_inventor i LEFT JOIN raw_location l ON l.location_id = i.location_id
),
patent_inventors AS (
  SELECT DISTINCT patent_id, inventor_id, inventor_sequence FROM raw_inventor WHERE inventor_id IS NOT NULL
),
first_assignee AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY assignee_id ORDER BY line_no) AS rn
    FROM raw_assignee WHERE assignee_id IS NOT NULL
  ) WHERE rn = 1
),
companies AS (
  SELECT a.assignee_id AS company_id,
    coalesce(a.organization,
      NULLIF(regexp_replace(coalesce(a.name_first, '') || ' ' || coalesce(a.name_last, ''),
                            '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), '')) AS name,
    a.assignee_type, l.country
  FROM first_assignee a LEFT JOIN raw_location l ON l.location_id = a.location_id
),
patent_companies AS (
  SELECT DISTINCT patent_id, assignee_id AS company_id, assignee_sequence
  FROM raw_assignee WHERE assignee_id IS NOT NULL
),
cpc_classifications AS (
  SELECT patent_id, cpc_sequence, cpc_section, cpc_class, cpc_subclass, cpc_group, cpc_type,
    CASE cpc_section
      WHEN 'A' THEN 'Human Necessities'
      WHEN 'B' THEN 'Performing Operations / Transporting'
      WHEN 'C' THEN 'Chemistry / Metallurgy'
      WHEN 'D' THEN 'Textiles / Paper'
      WHEN 'E' THEN 'Fixed Constructions'
      WHEN 'F' THEN 'Mechanical Engineering'
      WHEN 'G' THEN 'Physics'
      WHEN 'H' THEN 'Electricity'
      WHEN 'Y' THEN 'Emerging Technologies'
      ELSE 'Other' END AS technology_area,
    line_no
  FROM raw_cpc WHERE patent_id IS NOT NULL AND cpc_section IS NOT NULL
),
primary_classification AS (
  SELECT patent_id, cpc_section, cpc_subclass, cpc_group, technology_area, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY patent_id ORDER BY line_no) AS rn
    FROM cpc_classifications WHERE cpc_sequence = 0
  ) WHERE rn = 1
)
