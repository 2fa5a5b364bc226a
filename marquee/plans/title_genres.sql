-- One row per genre item of each title, with its 0-based position.
SELECT tconst, CAST(pos - 1 AS INTEGER) AS pos, genre
FROM (
    SELECT tconst,
           unnest(generate_series(1, len(string_split(genres, ',')))) AS pos,
           unnest(string_split(genres, ',')) AS genre
    FROM title_basics
    WHERE genres IS NOT NULL AND genres <> '\N'
)
