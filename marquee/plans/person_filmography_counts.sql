-- Per (person, category): distinct titles and distinct credits.
SELECT nconst, category, count(DISTINCT tconst) AS titles, count(DISTINCT (tconst, ordering)) AS credits
FROM title_principals GROUP BY nconst, category
