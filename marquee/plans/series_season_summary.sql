-- Per known parent: episodes, seasons, last season, unnumbered episodes, span of years, title.
WITH e AS (
    SELECT e.parentTconst, CASE WHEN regexp_full_match(e.seasonNumber, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(e.seasonNumber) AS INTEGER) END AS season, CASE WHEN regexp_full_match(b.startYear, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(b.startYear) AS INTEGER) END AS year
    FROM title_episode e LEFT JOIN title_basics b ON b.tconst = e.tconst
    WHERE e.parentTconst IS NOT NULL AND e.parentTconst <> '\N'
), s AS (
    SELECT parentTconst, count(*) AS episodes, count(DISTINCT season) AS seasons,
           max(season) AS max_season, count(*) FILTER (WHERE season IS NULL) AS unnumbered,
           min(year) AS first_year, max(year) AS last_year
    FROM e GROUP BY parentTconst
)
SELECT s.parentTconst, b.primaryTitle, s.episodes, s.seasons, s.max_season, s.unnumbered,
       s.first_year, s.last_year
FROM s LEFT JOIN title_basics b ON b.tconst = s.parentTconst
