-- Per table: rows delivered, copies dropped, rows with a dangling reference, and rows published.
WITH titles AS (SELECT tconst FROM title_basics), people AS (SELECT nconst FROM name_basics),
checked AS (
    SELECT 'title_basics' AS t, false AS bad FROM (SELECT DISTINCT * FROM title_basics)
    UNION ALL SELECT 'name_basics', false FROM (SELECT DISTINCT * FROM name_basics)
    UNION ALL SELECT 'title_akas', titleId <> '\N' AND titleId NOT IN (FROM titles) FROM (SELECT DISTINCT * FROM title_akas)
    UNION ALL SELECT 'title_crew', tconst <> '\N' AND tconst NOT IN (FROM titles) FROM (SELECT DISTINCT * FROM title_crew)
    UNION ALL SELECT 'title_ratings', tconst <> '\N' AND tconst NOT IN (FROM titles) FROM (SELECT DISTINCT * FROM title_ratings)
    UNION ALL SELECT 'title_episode', coalesce(tconst <> '\N' AND tconst NOT IN (FROM titles), false)
        OR coalesce(parentTconst <> '\N' AND parentTconst NOT IN (FROM titles), false) FROM (SELECT DISTINCT * FROM title_episode)
    UNION ALL SELECT 'title_principals', coalesce(tconst <> '\N' AND tconst NOT IN (FROM titles), false)
        OR coalesce(nconst <> '\N' AND nconst NOT IN (FROM people), false) FROM (SELECT DISTINCT * FROM title_principals)
), delivered AS (
    SELECT 'title_basics' AS t, count(*) AS n FROM title_basics
    UNION ALL SELECT 'name_basics', count(*) FROM name_basics
    UNION ALL SELECT 'title_akas', count(*) FROM title_akas
    UNION ALL SELECT 'title_crew', count(*) FROM title_crew
    UNION ALL SELECT 'title_ratings', count(*) FROM title_ratings
    UNION ALL SELECT 'title_episode', count(*) FROM title_episode
    UNION ALL SELECT 'title_principals', count(*) FROM title_principals
)
SELECT t AS "table", any_value(n) AS "rows", any_value(n) - count(*) AS copies,
       count(*) FILTER (WHERE bad) AS quarantined, count(*) FILTER (WHERE bad IS NOT TRUE) AS published
FROM checked JOIN delivered USING (t) GROUP BY t
