-- Per typed column: values present, and present but unreadable.
SELECT 'title_basics' AS "table", 'isAdult' AS "column",
       count(*) FILTER (WHERE isAdult IS NOT NULL AND isAdult <> '\N') AS present,
       count(*) FILTER (WHERE isAdult IS NOT NULL AND isAdult <> '\N' AND (NOT regexp_full_match(isAdult, ' *[+-]?[0-9]+ *') OR TRY_CAST(trim(isAdult) AS INTEGER) IS NULL)) AS unreadable
FROM title_basics
UNION ALL
SELECT 'title_basics' AS "table", 'startYear' AS "column",
       count(*) FILTER (WHERE startYear IS NOT NULL AND startYear <> '\N') AS present,
       count(*) FILTER (WHERE startYear IS NOT NULL AND startYear <> '\N' AND (NOT regexp_full_match(startYear, ' *[+-]?[0-9]+ *') OR TRY_CAST(trim(startYear) AS INTEGER) IS NULL)) AS unreadable
FROM title_basics
UNION ALL
SELECT 'title_basics' AS "table", 'endYear' AS "column",
       count(*) FILTER (WHERE endYear IS NOT NULL AND endYear <> '\N') AS present,
       count(*) FILTER (WHERE endYear IS NOT NULL AND endYear <> '\N' AND (NOT regexp_full_match(endYear, ' *[+-]?[0-9]+ *') OR TRY_CAST(trim(endYear) AS INTEGER) IS NULL)) AS unreadable
FROM title_basics
UNION ALL
SELECT 'title_basics' AS "table", 'runtimeMinutes' AS "column",
       count(*) FILTER (WHERE runtimeMinutes IS NOT NULL AND runtimeMinutes <> '\N') AS present,
       count(*) FILTER (WHERE runtimeMinutes IS NOT NULL AND runtimeMinutes <> '\N' AND (NOT regexp_full_match(runtimeMinutes, ' *[+-]?[0-9]+ *') OR TRY_CAST(trim(runtimeMinutes) AS INTEGER) IS NULL)) AS unreadable
FROM title_basics
UNION ALL
SELECT 'title_basics' AS "table", 'genres' AS "column",
       count(*) FILTER (WHERE genres IS NOT NULL AND genres <> '\N') AS present,
       count(*) FILTER (WHERE genres IS NOT NULL AND genres <> '\N' AND (false)) AS unreadable
FROM title_basics
UNION ALL
SELECT 'name_basics' AS "table", 'birthYear' AS "column",
       count(*) FILTER (WHERE birthYear IS NOT NULL AND birthYear <> '\N') AS present,
       count(*) FILTER (WHERE birthYear IS NOT NULL AND birthYear <> '\N' AND (NOT regexp_full_match(birthYear, ' *[+-]?[0-9]+ *') OR TRY_CAST(trim(birthYear) AS INTEGER) IS NULL)) AS unreadable
FROM name_basics
UNION ALL
SELECT 'name_basics' AS "table", 'deathYear' AS "column",
       count(*) FILTER (WHERE deathYear IS NOT NULL AND deathYear <> '\N') AS present,
       count(*) FILTER (WHERE deathYear IS NOT NULL AND deathYear <> '\N' AND (NOT regexp_full_match(deathYear, ' *[+-]?[0-9]+ *') OR TRY_CAST(trim(deathYear) AS INTEGER) IS NULL)) AS unreadable
FROM name_basics
UNION ALL
SELECT 'title_akas' AS "table", 'ordering' AS "column",
       count(*) FILTER (WHERE ordering IS NOT NULL AND ordering <> '\N') AS present,
       count(*) FILTER (WHERE ordering IS NOT NULL AND ordering <> '\N' AND (NOT regexp_full_match(ordering, ' *[+-]?[0-9]+ *') OR TRY_CAST(trim(ordering) AS INTEGER) IS NULL)) AS unreadable
FROM title_akas
UNION ALL
SELECT 'title_principals' AS "table", 'ordering' AS "column",
       count(*) FILTER (WHERE ordering IS NOT NULL AND ordering <> '\N') AS present,
       count(*) FILTER (WHERE ordering IS NOT NULL AND ordering <> '\N' AND (NOT regexp_full_match(ordering, ' *[+-]?[0-9]+ *') OR TRY_CAST(trim(ordering) AS INTEGER) IS NULL)) AS unreadable
FROM title_principals
UNION ALL
SELECT 'title_episode' AS "table", 'seasonNumber' AS "column",
       count(*) FILTER (WHERE seasonNumber IS NOT NULL AND seasonNumber <> '\N') AS present,
       count(*) FILTER (WHERE seasonNumber IS NOT NULL AND seasonNumber <> '\N' AND (NOT regexp_full_match(seasonNumber, ' *[+-]?[0-9]+ *') OR TRY_CAST(trim(seasonNumber) AS INTEGER) IS NULL)) AS unreadable
FROM title_episode
UNION ALL
SELECT 'title_episode' AS "table", 'episodeNumber' AS "column",
       count(*) FILTER (WHERE episodeNumber IS NOT NULL AND episodeNumber <> '\N') AS present,
       count(*) FILTER (WHERE episodeNumber IS NOT NULL AND episodeNumber <> '\N' AND (NOT regexp_full_match(episodeNumber, ' *[+-]?[0-9]+ *') OR TRY_CAST(trim(episodeNumber) AS INTEGER) IS NULL)) AS unreadable
FROM title_episode
UNION ALL
SELECT 'title_ratings' AS "table", 'averageRating' AS "column",
       count(*) FILTER (WHERE averageRating IS NOT NULL AND averageRating <> '\N') AS present,
       count(*) FILTER (WHERE averageRating IS NOT NULL AND averageRating <> '\N' AND (NOT regexp_full_match(averageRating, '[0-9]+(\.[0-9])?') OR TRY_CAST(averageRating AS DECIMAL(3,1)) IS NULL)) AS unreadable
FROM title_ratings
UNION ALL
SELECT 'title_ratings' AS "table", 'numVotes' AS "column",
       count(*) FILTER (WHERE numVotes IS NOT NULL AND numVotes <> '\N') AS present,
       count(*) FILTER (WHERE numVotes IS NOT NULL AND numVotes <> '\N' AND (NOT regexp_full_match(numVotes, ' *[+-]?[0-9]+ *') OR TRY_CAST(trim(numVotes) AS INTEGER) IS NULL)) AS unreadable
FROM title_ratings
