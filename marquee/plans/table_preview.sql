-- The ten title rows with the smallest keys, as stored.
SELECT * FROM title_basics
ORDER BY tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear,
         runtimeMinutes, genres
LIMIT 10
