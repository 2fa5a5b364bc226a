-- The 50 parent titles with the most episodes, each parent on its own.
SELECT b.tconst, b.primaryTitle, count(*) AS episodes
FROM title_episode e
JOIN title_basics b ON b.tconst = e.parentTconst
GROUP BY b.tconst, b.primaryTitle
ORDER BY episodes DESC, b.primaryTitle ASC, b.tconst ASC
LIMIT 50
