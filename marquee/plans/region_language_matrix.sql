-- Distinct names per (region, language), missing as null, plus a '*' total per region.
WITH names AS (
    SELECT DISTINCT titleId, ordering, NULLIF(region, '\N') AS region, NULLIF(language, '\N') AS language
    FROM title_akas
)
SELECT region, language, count(DISTINCT (titleId, ordering)) AS names FROM names GROUP BY region, language
UNION ALL
SELECT region, '*', count(DISTINCT (titleId, ordering)) FROM names GROUP BY region
