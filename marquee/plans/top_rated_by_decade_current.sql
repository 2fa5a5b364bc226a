-- Ten best-rated titles per decade on the ratings snapshot with the rating feed applied.
WITH v AS (SELECT DISTINCT * FROM rating_feed WHERE tconst IS NOT NULL AND tconst NOT IN ('\N', '') AND averageRating BETWEEN 1.0 AND 10.0 AND numVotes >= 0 AND eventTime IS NOT NULL),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY eventTime DESC, seq DESC) AS rn FROM v
    ) WHERE rn = 1
),
snap AS (
    SELECT tconst,
           CASE WHEN regexp_full_match(averageRating, '[0-9]+(\.[0-9])?')
                THEN CAST(TRY_CAST(averageRating AS DECIMAL(3,1)) AS DOUBLE) END AS rating
    FROM title_ratings
),
current AS (
    SELECT coalesce(l.tconst, s.tconst) AS tconst,
           CASE WHEN l.tconst IS NOT NULL THEN l.averageRating ELSE s.rating END AS rating
    FROM snap s FULL OUTER JOIN latest l ON l.tconst = s.tconst
),
rated AS (
    SELECT b.tconst, b.primaryTitle,
           CASE WHEN regexp_full_match(b.startYear, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(trim(b.startYear) AS INTEGER) END AS y,
           c.rating
    FROM title_basics b JOIN current c ON c.tconst = b.tconst
),
ranked AS (
    SELECT CAST(CAST(floor(y / 10) * 10 AS INTEGER) AS VARCHAR) || ' - '
             || CAST(CAST(floor(y / 10) * 10 AS INTEGER) + 9 AS VARCHAR) AS decade,
           primaryTitle, rating AS averageRating,
           row_number() OVER (PARTITION BY CAST(floor(y / 10) AS INTEGER)
                              ORDER BY rating DESC NULLS LAST, primaryTitle ASC, tconst ASC) AS row_num
    FROM rated
)
SELECT decade, primaryTitle, averageRating, CAST(row_num AS BIGINT) AS row_num
FROM ranked WHERE row_num <= 10
ORDER BY decade DESC NULLS LAST, row_num ASC
