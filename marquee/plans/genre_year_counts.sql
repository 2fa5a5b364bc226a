-- Distinct titles per (genre, start year).
WITH items AS (
    SELECT tconst, CASE WHEN regexp_full_match(startYear, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(startYear) AS INTEGER) END AS year, unnest(string_split(genres, ',')) AS genre
    FROM title_basics WHERE genres IS NOT NULL AND genres <> '\N'
)
SELECT genre, year, count(DISTINCT tconst) AS titles
FROM items WHERE year IS NOT NULL AND genre <> ''
GROUP BY genre, year
