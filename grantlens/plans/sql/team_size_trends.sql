WITH sizes AS (
  SELECT patent_id, count(DISTINCT inventor_id) AS team FROM patent_inventors GROUP BY patent_id
),
per_patent AS (
  SELECT p.year, coalesce(s.team, 0) AS team
  FROM patents p LEFT JOIN sizes s ON s.patent_id = p.patent_id
  WHERE p.year BETWEEN 1976 AND 2025
)
SELECT year, count(*) AS patents,
       round_even(CAST(sum(team) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 10000.0, 0) / 10000.0 AS mean_team_size,
       CAST(max(team) AS BIGINT) AS max_team_size,
       round_even(CAST(count(*) FILTER (WHERE team = 1) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 10000.0, 0) / 10000.0
         AS solo_share
FROM per_patent
GROUP BY year
ORDER BY year
