-- Each title with its start year as an integer and its decade as text.
WITH y AS (
    SELECT tconst,
           CASE WHEN regexp_full_match(startYear, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(trim(startYear) AS INTEGER) END AS start_year
    FROM title_basics
)
SELECT tconst, start_year,
       CAST(CAST(floor(start_year / 10) * 10 AS INTEGER) AS VARCHAR) || ' - '
         || CAST(CAST(floor(start_year / 10) * 10 AS INTEGER) + 9 AS VARCHAR) AS decade
FROM y
