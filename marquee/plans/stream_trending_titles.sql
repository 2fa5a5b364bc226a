-- Per UTC day of event time, the ten titles with most valid on-time messages.
WITH v AS (
    SELECT DISTINCT * FROM rating_feed WHERE tconst IS NOT NULL AND tconst NOT IN ('\N', '') AND averageRating BETWEEN 1.0 AND 10.0 AND numVotes >= 0 AND eventTime IS NOT NULL AND ingestTime - eventTime <= INTERVAL 2 HOUR
), c AS (
    SELECT CAST(eventTime AS DATE) AS day, tconst, count(DISTINCT seq) AS updates FROM v GROUP BY 1, 2
)
SELECT day, CAST(rank AS INTEGER) AS rank, tconst, updates FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY updates DESC, tconst ASC) AS rank FROM c
) WHERE rank <= 10
