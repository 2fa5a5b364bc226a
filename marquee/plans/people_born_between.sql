-- Names of people born 1801 to 1900 inclusive; a text integer is an optional sign and digits.
SELECT primaryName
FROM name_basics
WHERE CASE WHEN regexp_full_match(birthYear, ' *[+-]?[0-9]+ *')
           THEN TRY_CAST(trim(birthYear) AS INTEGER) END BETWEEN 1801 AND 1900
