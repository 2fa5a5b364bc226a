-- Every distinct feed message once.
SELECT DISTINCT seq, tconst, averageRating, numVotes, eventTime, ingestTime FROM rating_feed
