-- Per (genre, year): titles, last year's count, the change and the running total of the genre.
WITH items AS (
    SELECT tconst, CASE WHEN regexp_full_match(startYear, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(startYear) AS INTEGER) END AS year, unnest(string_split(genres, ',')) AS genre
    FROM title_basics WHERE genres IS NOT NULL AND genres <> '\N'
), counts AS (
    SELECT genre, year, count(DISTINCT tconst) AS titles
    FROM items WHERE year IS NOT NULL AND genre <> ''
    GROUP BY genre, year
)
SELECT c.genre, c.year, c.titles, coalesce(p.titles, 0) AS prev_titles,
       c.titles - coalesce(p.titles, 0) AS change,
       CAST(sum(c.titles) OVER (PARTITION BY c.genre ORDER BY c.year) AS BIGINT) AS cumulative
FROM counts c LEFT JOIN counts p ON p.genre = c.genre AND p.year = c.year - 1
