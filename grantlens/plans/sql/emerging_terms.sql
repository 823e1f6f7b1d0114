WITH texts AS (
  SELECT patent_id, year, regexp_extract_all(lower(t), '[\p{L}\p{Nd}]+') AS words
  FROM (SELECT patent_id, year, unnest([title, abstract]) AS t FROM patents WHERE year IS NOT NULL)
  WHERE t IS NOT NULL
),
used AS (
  SELECT DISTINCT patent_id, year, term FROM (
    SELECT patent_id, year, unnest(list_concat(
      words,
      list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1]),
      list_transform(range(1, len(words) - 1), lambda i: words[i] || ' ' || words[i + 1] || ' ' || words[i + 2])
    )) AS term FROM texts
  )
),
totals AS (
  SELECT count(*) FILTER (WHERE year BETWEEN 2000 AND 2014) AS h, count(*) FILTER (WHERE year >= 2015) AS r FROM patents
),
counted AS (
  SELECT term, count(*) FILTER (WHERE year >= 2015) AS recent_patents,
    count(*) FILTER (WHERE year BETWEEN 2000 AND 2014) AS historical_patents, min(year) AS first_year
  FROM used GROUP BY term
)
SELECT term, recent_patents, historical_patents, first_year,
  recent_patents * CAST(h AS DOUBLE) / (greatest(historical_patents, 1) * CAST(r AS DOUBLE)) AS growth
FROM counted, totals WHERE recent_patents >= 50
