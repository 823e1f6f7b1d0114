WITH pk_patents AS (SELECT count(*) AS n FROM patents GROUP BY patent_id HAVING count(*) > 1),
pk_inventors AS (SELECT count(*) AS n FROM inventors GROUP BY inventor_id HAVING count(*) > 1),
pk_companies AS (SELECT count(*) AS n FROM companies GROUP BY company_id HAVING count(*) > 1),
pk_pi AS (SELECT count(*) AS n FROM patent_inventors GROUP BY patent_id, inventor_id HAVING count(*) > 1),
pk_pc AS (SELECT count(*) AS n FROM patent_companies GROUP BY patent_id, company_id HAVING count(*) > 1),
fk_pi_patent AS (SELECT patent_id AS v FROM patent_inventors
                 WHERE patent_id IS NOT NULL AND patent_id NOT IN (SELECT patent_id FROM patents)),
fk_pi_inventor AS (SELECT inventor_id AS v FROM patent_inventors
                   WHERE inventor_id IS NOT NULL AND inventor_id NOT IN (SELECT inventor_id FROM inventors)),
fk_pc_patent AS (SELECT patent_id AS v FROM patent_companies
                 WHERE patent_id IS NOT NULL AND patent_id NOT IN (SELECT patent_id FROM patents)),
fk_pc_company AS (SELECT company_id AS v FROM patent_companies
                  WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM companies))
SELECT 'primary' AS kind, 'patents' AS table_name, 'patent_id' AS columns,
       count(*) AS violating_keys, CAST(coalesce(sum(n), 0) AS BIGINT) AS violating_rows FROM pk_patents
UNION ALL SELECT 'primary', 'inventors', 'inventor_id', count(*), CAST(coalesce(sum(n), 0) AS BIGINT) FROM pk_inventors
UNION ALL SELECT 'primary', 'companies', 'company_id', count(*), CAST(coalesce(sum(n), 0) AS BIGINT) FROM pk_companies
UNION ALL SELECT 'primary', 'patent_inventors', 'patent_id,inventor_id', count(*), CAST(coalesce(sum(n), 0) AS BIGINT) FROM pk_pi
UNION ALL SELECT 'primary', 'patent_companies', 'patent_id,company_id', count(*), CAST(coalesce(sum(n), 0) AS BIGINT) FROM pk_pc
UNION ALL SELECT 'foreign', 'patent_inventors', 'patent_id', count(DISTINCT v), count(*) FROM fk_pi_patent
UNION ALL SELECT 'foreign', 'patent_inventors', 'inventor_id', count(DISTINCT v), count(*) FROM fk_pi_inventor
UNION ALL SELECT 'foreign', 'patent_companies', 'patent_id', count(DISTINCT v), count(*) FROM fk_pc_patent
UNION ALL SELECT 'foreign', 'patent_companies', 'company_id', count(DISTINCT v), count(*) FROM fk_pc_company
