-- Rows per (title type, decade) partition of the typed title table.
WITH y AS (
    SELECT titleType,
           CASE WHEN regexp_full_match(startYear, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(trim(startYear) AS INTEGER) END AS start_year
    FROM title_basics
)
SELECT titleType,
       CAST(CAST(floor(start_year / 10) * 10 AS INTEGER) AS VARCHAR) || ' - '
         || CAST(CAST(floor(start_year / 10) * 10 AS INTEGER) + 9 AS VARCHAR) AS decade,
       count(*) AS rows
FROM y
GROUP BY ALL
