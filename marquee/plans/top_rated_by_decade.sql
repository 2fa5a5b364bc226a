-- Ten best-rated titles per decade of start year; unknown years form a null decade.
WITH rated AS (
    SELECT b.tconst, b.primaryTitle,
           CASE WHEN regexp_full_match(b.startYear, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(trim(b.startYear) AS INTEGER) END AS y,
           CASE WHEN regexp_full_match(r.averageRating, '[0-9]+(\.[0-9])?')
                THEN CAST(TRY_CAST(r.averageRating AS DECIMAL(3,1)) AS DOUBLE) END AS rating
    FROM title_basics b JOIN title_ratings r ON r.tconst = b.tconst
), labelled AS (
    SELECT *, CAST(CAST(floor(y / 10) * 10 AS INTEGER) AS VARCHAR) || ' - '
              || CAST(CAST(floor(y / 10) * 10 AS INTEGER) + 9 AS VARCHAR) AS decade
    FROM rated
), ranked AS (
    SELECT decade, primaryTitle, rating AS averageRating,
           row_number() OVER (PARTITION BY decade
                              ORDER BY rating DESC NULLS LAST, primaryTitle ASC, tconst ASC) AS row_num
    FROM labelled
)
SELECT decade, primaryTitle, averageRating, CAST(row_num AS BIGINT) AS row_num
FROM ranked WHERE row_num <= 10
ORDER BY decade DESC NULLS LAST, row_num ASC
