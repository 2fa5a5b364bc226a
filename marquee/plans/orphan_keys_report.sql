-- Per reference between catalogue tables: rows with a value, rows pointing to nothing, rows missing.
WITH refs AS (
    SELECT 'title_akas.titleId' AS reference, titleId AS v, 'b' AS target FROM title_akas
    UNION ALL SELECT 'title_principals.tconst', tconst, 'b' FROM title_principals
    UNION ALL SELECT 'title_crew.tconst', tconst, 'b' FROM title_crew
    UNION ALL SELECT 'title_episode.tconst', tconst, 'b' FROM title_episode
    UNION ALL SELECT 'title_episode.parentTconst', parentTconst, 'b' FROM title_episode
    UNION ALL SELECT 'title_ratings.tconst', tconst, 'b' FROM title_ratings
    UNION ALL SELECT 'title_principals.nconst', nconst, 'n' FROM title_principals
)
SELECT reference,
       count(*) FILTER (WHERE v IS NOT NULL AND v <> '\N') AS rows,
       count(*) FILTER (WHERE v IS NOT NULL AND v <> '\N' AND (
           (target = 'b' AND v NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL))
           OR (target = 'n' AND v NOT IN (SELECT nconst FROM name_basics WHERE nconst IS NOT NULL)))) AS orphans,
       count(*) FILTER (WHERE v IS NULL OR v = '\N') AS missing
FROM refs
GROUP BY reference
