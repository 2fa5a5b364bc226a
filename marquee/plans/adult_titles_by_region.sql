-- The 100 regions with the most localised-title rows of adult titles.
SELECT a.region, count(*) AS total
FROM title_akas a
JOIN title_basics b ON b.tconst = a.titleId
WHERE a.region IS NOT NULL AND a.region <> '\N'
  AND CASE WHEN regexp_full_match(b.isAdult, ' *[+-]?[0-9]+ *')
           THEN TRY_CAST(trim(b.isAdult) AS INTEGER) END = 1
GROUP BY a.region
ORDER BY total DESC, a.region ASC
LIMIT 100
