-- Directors and writers of every title, one row per listed person, with the name when known.
WITH listed AS (
    SELECT tconst, 'director' AS role,
           unnest(generate_series(0, len(string_split(directors, ',')) - 1)) AS pos,
           unnest(string_split(directors, ',')) AS nconst
    FROM title_crew WHERE directors IS NOT NULL AND directors <> '\N'
    UNION ALL
    SELECT tconst, 'writer',
           unnest(generate_series(0, len(string_split(writers, ',')) - 1)),
           unnest(string_split(writers, ','))
    FROM title_crew WHERE writers IS NOT NULL AND writers <> '\N'
)
SELECT l.tconst, l.role, CAST(l.pos AS INTEGER) AS pos, l.nconst, n.primaryName
FROM listed l LEFT JOIN name_basics n ON n.nconst = l.nconst
