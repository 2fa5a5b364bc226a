-- The 100 people credited on the most distinct titles, with their names.
WITH c AS (SELECT nconst, count(DISTINCT tconst) AS titles FROM title_principals GROUP BY nconst)
SELECT c.nconst, n.primaryName, c.titles
FROM c LEFT JOIN name_basics n ON n.nconst = c.nconst
ORDER BY c.titles DESC, c.nconst ASC
LIMIT 100
