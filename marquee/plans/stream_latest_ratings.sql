-- Newest valid message per title.
WITH v AS (SELECT DISTINCT * FROM rating_feed WHERE tconst IS NOT NULL AND tconst NOT IN ('\N', '') AND averageRating BETWEEN 1.0 AND 10.0 AND numVotes >= 0 AND eventTime IS NOT NULL)
SELECT tconst, averageRating, numVotes, eventTime, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY eventTime DESC, seq DESC) AS rn FROM v
) WHERE rn = 1
