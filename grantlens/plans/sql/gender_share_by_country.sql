WITH g AS (
  SELECT country, gender_code, count(*) AS inventors FROM inventors WHERE country IS NOT NULL GROUP BY country, gender_code
)
SELECT country, gender_code, inventors,
       round_even(CAST(inventors AS DOUBLE) / CAST(sum(inventors) OVER (PARTITION BY country) AS DOUBLE) * 10000.0, 0) / 10000.0
         AS share
FROM g
ORDER BY country, gender_code NULLS FIRST
