-- Ten best-rated titles per genre item; a title competes in every genre it lists.
WITH rated AS (
    SELECT b.tconst, b.primaryTitle, b.genres,
           CASE WHEN regexp_full_match(r.averageRating, '[0-9]+(\.[0-9])?')
                THEN CAST(TRY_CAST(r.averageRating AS DECIMAL(3,1)) AS DOUBLE) END AS rating
    FROM title_basics b JOIN title_ratings r ON r.tconst = b.tconst
    WHERE b.genres IS NOT NULL AND b.genres <> '\N'
), items AS (
    SELECT tconst, primaryTitle, rating, unnest(string_split(genres, ',')) AS genre FROM rated
), ranked AS (
    SELECT genre, primaryTitle, rating AS averageRating,
           row_number() OVER (PARTITION BY genre
                              ORDER BY rating DESC NULLS LAST, primaryTitle ASC, tconst ASC) AS row_num
    FROM items WHERE genre <> '\N'
)
SELECT genre, primaryTitle, averageRating, CAST(row_num AS BIGINT) AS row_num
FROM ranked WHERE row_num <= 10
ORDER BY genre DESC, row_num ASC
