WITH organisation AS (
  SELECT assignee_id AS company_id, organization AS name,
    regexp_replace(lower(organization), '[^\p{L}\p{M}\p{Nd}]', '', 'g') AS match
  FROM first_assignee WHERE organization IS NOT NULL
),
owner AS (
  SELECT company_id, name, min(company_id) OVER (PARTITION BY match, CASE WHEN match = '' THEN company_id END) AS owner_id
  FROM organisation
)
SELECT o.owner_id, max(CASE WHEN o.company_id = o.owner_id THEN o.name END) AS name,
  count(DISTINCT o.company_id) AS company_count, count(DISTINCT pc.patent_id) AS patent_count
FROM owner o LEFT JOIN patent_companies pc ON pc.company_id = o.company_id
GROUP BY o.owner_id
