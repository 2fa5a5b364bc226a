-- The 50 parent display titles with the most episodes.
SELECT b.primaryTitle, count(*) AS episodes
FROM title_episode e
JOIN title_basics b ON b.tconst = e.parentTconst
GROUP BY b.primaryTitle
ORDER BY episodes DESC, b.primaryTitle ASC
LIMIT 50
