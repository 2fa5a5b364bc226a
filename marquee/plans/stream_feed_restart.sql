-- Every distinct valid message once, late ones included.
SELECT DISTINCT seq, tconst, averageRating, numVotes, eventTime, ingestTime FROM rating_feed WHERE tconst IS NOT NULL AND tconst NOT IN ('\N', '') AND averageRating BETWEEN 1.0 AND 10.0 AND numVotes >= 0 AND eventTime IS NOT NULL
