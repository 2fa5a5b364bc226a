-- Five best-rated titles per (genre item, decade); unknown years left out.
WITH rated AS (
    SELECT b.tconst, b.primaryTitle, b.genres,
           CASE WHEN regexp_full_match(b.startYear, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(trim(b.startYear) AS INTEGER) END AS y,
           CASE WHEN regexp_full_match(r.averageRating, '[0-9]+(\.[0-9])?')
                THEN CAST(TRY_CAST(r.averageRating AS DECIMAL(3,1)) AS DOUBLE) END AS rating
    FROM title_basics b JOIN title_ratings r ON r.tconst = b.tconst
    WHERE b.genres IS NOT NULL AND b.genres <> '\N'
), items AS (
    SELECT tconst, primaryTitle, rating,
           CAST(CAST(floor(y / 10) * 10 AS INTEGER) AS VARCHAR) || ' - '
             || CAST(CAST(floor(y / 10) * 10 AS INTEGER) + 9 AS VARCHAR) AS decade,
           unnest(string_split(genres, ',')) AS genre
    FROM rated WHERE y IS NOT NULL
), ranked AS (
    SELECT genre, decade, primaryTitle, rating AS averageRating,
           row_number() OVER (PARTITION BY genre, decade
                              ORDER BY rating DESC NULLS LAST, primaryTitle ASC, tconst ASC) AS row_num
    FROM items WHERE genre <> '\N'
)
SELECT genre, decade, primaryTitle, averageRating, CAST(row_num AS BIGINT) AS row_num
FROM ranked WHERE row_num <= 5
ORDER BY genre DESC, decade DESC, row_num ASC
