-- Per birth decade: people, recorded deaths, mean age at death, impossible death years.
WITH p AS (SELECT CASE WHEN regexp_full_match(birthYear, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(birthYear) AS INTEGER) END AS b, CASE WHEN regexp_full_match(deathYear, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(deathYear) AS INTEGER) END AS d FROM name_basics)
SELECT CAST(floor(b / 10) * 10 AS INTEGER) AS birth_decade, count(*) AS people,
       count(*) FILTER (WHERE d >= b) AS dead,
       avg(d - b) FILTER (WHERE d >= b) AS mean_age,
       count(*) FILTER (WHERE d < b) AS bad_years
FROM p WHERE b IS NOT NULL GROUP BY 1
