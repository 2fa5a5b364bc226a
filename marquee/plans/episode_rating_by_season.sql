-- Per (parent, season): rated episodes and their mean rating.
WITH r AS (
    SELECT e.parentTconst, CASE WHEN regexp_full_match(e.seasonNumber, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(e.seasonNumber) AS INTEGER) END AS season, CASE WHEN regexp_full_match(r.averageRating, '[0-9]+(\.[0-9])?') THEN CAST(TRY_CAST(r.averageRating AS DECIMAL(3,1)) AS DOUBLE) END AS rating
    FROM title_episode e JOIN title_ratings r ON r.tconst = e.tconst
    WHERE e.parentTconst IS NOT NULL AND e.parentTconst <> '\N'
)
SELECT parentTconst, season, count(*) AS rated_episodes, avg(rating) AS avg_rating
FROM r WHERE rating IS NOT NULL GROUP BY parentTconst, season
