-- Valid on-time messages and titles per hour of event time.
WITH v AS (
    SELECT DISTINCT * FROM rating_feed WHERE tconst IS NOT NULL AND tconst NOT IN ('\N', '') AND averageRating BETWEEN 1.0 AND 10.0 AND numVotes >= 0 AND eventTime IS NOT NULL AND ingestTime - eventTime <= INTERVAL 2 HOUR
)
SELECT date_trunc('hour', eventTime) AS window_start,
       date_trunc('hour', eventTime) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT seq) AS updates, count(DISTINCT tconst) AS titles
FROM v GROUP BY 1, 2
