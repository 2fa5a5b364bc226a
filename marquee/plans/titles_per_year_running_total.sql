-- Titles per known start year, running total, and share of the year's decade.
WITH y AS (
    SELECT CASE WHEN regexp_full_match(startYear, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(startYear) AS INTEGER) END AS year, count(*) AS titles FROM title_basics GROUP BY 1
)
SELECT year, titles,
       CAST(sum(titles) OVER (ORDER BY year) AS BIGINT) AS running_total,
       titles / sum(titles) OVER (PARTITION BY CAST(floor(year / 10) AS INTEGER)) AS share_of_decade
FROM y WHERE year IS NOT NULL
