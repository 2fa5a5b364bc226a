-- Per known region: distinct listed titles, adult ones among them, and the share.
WITH t AS (
    SELECT DISTINCT a.region, b.tconst, (CASE WHEN regexp_full_match(b.isAdult, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(b.isAdult) AS INTEGER) END) = 1 AS adult
    FROM title_akas a JOIN title_basics b ON b.tconst = a.titleId
    WHERE a.region IS NOT NULL AND a.region <> '\N'
)
SELECT region, count(*) AS titles, count(*) FILTER (WHERE adult) AS adult,
       count(*) FILTER (WHERE adult) / count(*) AS share
FROM t GROUP BY region
