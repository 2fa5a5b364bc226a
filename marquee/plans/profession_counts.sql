-- Per profession: distinct people listing it, and how many list it first.
WITH items AS (
    SELECT nconst,
           unnest(generate_series(1, len(string_split(primaryProfession, ',')))) AS pos,
           unnest(string_split(primaryProfession, ',')) AS profession
    FROM name_basics WHERE primaryProfession IS NOT NULL AND primaryProfession <> '\N'
)
SELECT profession, count(DISTINCT nconst) AS people,
       count(DISTINCT CASE WHEN pos = 1 THEN nconst END) AS listed_first
FROM items WHERE profession <> '' GROUP BY profession
