-- Per title: distinct orderings, distinct known regions and languages.
SELECT titleId,
       count(DISTINCT ordering) AS names,
       count(DISTINCT CASE WHEN region <> '\N' THEN region END) AS regions,
       count(DISTINCT CASE WHEN language <> '\N' THEN language END) AS languages
FROM title_akas
GROUP BY titleId
