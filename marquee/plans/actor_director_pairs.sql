-- The 100 actor-director pairs sharing the most titles.
WITH a AS (SELECT DISTINCT tconst, nconst FROM title_principals WHERE category IN ('actor', 'actress')),
     d AS (SELECT DISTINCT tconst, nconst FROM title_principals WHERE category = 'director')
SELECT a.nconst AS actor, d.nconst AS director, count(*) AS titles
FROM a JOIN d ON a.tconst = d.tconst AND a.nconst <> d.nconst
GROUP BY a.nconst, d.nconst
ORDER BY titles DESC, actor ASC, director ASC
LIMIT 100
