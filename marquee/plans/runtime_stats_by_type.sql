-- Runtime statistics per title type, with the lower median.
WITH t AS (SELECT titleType, CASE WHEN regexp_full_match(runtimeMinutes, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(runtimeMinutes) AS INTEGER) END AS m FROM title_basics)
SELECT titleType, count(m) AS n, count(*) FILTER (WHERE m IS NULL) AS missing,
       min(m) AS min_minutes, max(m) AS max_minutes, avg(m) AS mean_minutes,
       CAST(quantile_disc(m, 0.5) AS INTEGER) AS median_minutes
FROM t GROUP BY titleType
