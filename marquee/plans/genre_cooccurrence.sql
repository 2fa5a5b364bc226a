-- Titles listing both genres, per unordered pair of different genres.
WITH items AS (
    SELECT DISTINCT tconst, unnest(string_split(genres, ',')) AS genre
    FROM title_basics WHERE genres IS NOT NULL AND genres <> '\N'
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS titles
FROM items a JOIN items b ON a.tconst = b.tconst AND a.genre < b.genre
WHERE a.genre <> '' AND b.genre <> ''
GROUP BY a.genre, b.genre
