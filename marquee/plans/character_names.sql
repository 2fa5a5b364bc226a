-- Characters of each distinct credit, one row per name with its position.
WITH c AS (
    SELECT DISTINCT tconst, ordering, characters FROM title_principals
    WHERE characters IS NOT NULL AND characters <> '\N'
      AND json_valid(characters) AND json_type(characters) = 'ARRAY'
), names AS (
    SELECT tconst, ordering, CAST(characters AS JSON)::VARCHAR[] AS names FROM c
)
SELECT tconst, ordering, CAST(pos - 1 AS INTEGER) AS pos, character
FROM (
    SELECT tconst, ordering,
           unnest(generate_series(1, len(names))) AS pos,
           unnest(names) AS character
    FROM names
)
WHERE character IS NOT NULL
