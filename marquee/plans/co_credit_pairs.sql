-- Pairs of people credited together on at least three distinct titles.
WITH pt AS (SELECT DISTINCT tconst, nconst FROM title_principals)
SELECT a.nconst AS person_a, b.nconst AS person_b, count(*) AS shared
FROM pt a JOIN pt b ON a.tconst = b.tconst AND a.nconst < b.nconst
GROUP BY a.nconst, b.nconst
HAVING count(*) >= 3
