-- Each person's known-for list resolved to titles.
WITH listed AS (
    SELECT nconst,
           unnest(generate_series(0, len(string_split(knownForTitles, ',')) - 1)) AS pos,
           unnest(string_split(knownForTitles, ',')) AS tconst
    FROM name_basics WHERE knownForTitles IS NOT NULL AND knownForTitles <> '\N'
)
SELECT l.nconst, CAST(l.pos AS INTEGER) AS pos, l.tconst, b.primaryTitle, b.titleType
FROM listed l LEFT JOIN title_basics b ON b.tconst = l.tconst
