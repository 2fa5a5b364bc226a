-- Display titles of movies running more than 120 minutes.
SELECT primaryTitle
FROM title_basics
WHERE titleType = 'movie'
  AND CASE WHEN regexp_full_match(runtimeMinutes, ' *[+-]?[0-9]+ *')
           THEN TRY_CAST(trim(runtimeMinutes) AS INTEGER) END > 120
