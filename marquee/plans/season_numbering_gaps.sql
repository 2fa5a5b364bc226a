-- Per series season: episode rows, distinct numbers, number range, numbers missing from it.
WITH e AS (
    SELECT parentTconst,
           CASE WHEN regexp_full_match(seasonNumber, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(trim(seasonNumber) AS INTEGER) END AS season,
           CASE WHEN regexp_full_match(episodeNumber, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(trim(episodeNumber) AS INTEGER) END AS number
    FROM title_episode
    WHERE parentTconst IS NOT NULL AND parentTconst <> '\N'
)
SELECT parentTconst, season, count(*) AS episodes, count(DISTINCT number) AS numbers,
       min(number) AS first_number, max(number) AS last_number,
       CAST(max(number) AS BIGINT) - min(number) + 1 - count(DISTINCT number) AS missing_numbers
FROM e WHERE season IS NOT NULL AND number IS NOT NULL
GROUP BY parentTconst, season
