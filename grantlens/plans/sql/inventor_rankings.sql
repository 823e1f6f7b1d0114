WITH c AS (
  SELECT pi.inventor_id, i.name, i.country, count(*) AS n
  FROM patent_inventors pi JOIN inventors i ON i.inventor_id = pi.inventor_id
  WHERE i.name IS NOT NULL AND i.country IS NOT NULL
  GROUP BY pi.inventor_id, i.name, i.country
),
r AS (
  SELECT *, rank() OVER (ORDER BY n DESC) AS overall_rank,
         rank() OVER (PARTITION BY country ORDER BY n DESC) AS rank_in_country,
         sum(n) OVER () AS total
  FROM c
)
SELECT inventor_id, name, country, n AS patent_count, CAST(overall_rank AS BIGINT) AS overall_rank,
       CAST(rank_in_country AS BIGINT) AS rank_in_country,
       round_even(CAST(n AS DOUBLE) / CAST(total AS DOUBLE) * 100.0 * 10000.0, 0) / 10000.0 AS pct_of_all
FROM r
ORDER BY overall_rank, inventor_id
LIMIT 50
