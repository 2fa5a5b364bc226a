-- Distinct messages failing a check, with the first reason they fail.
SELECT * FROM (
    SELECT DISTINCT seq, tconst,
           CASE WHEN tconst IS NULL OR tconst IN ('\N', '') THEN 'missing_title'
                WHEN eventTime IS NULL THEN 'missing_time'
                WHEN averageRating IS NULL OR averageRating < 1.0 OR averageRating > 10.0 THEN 'bad_rating'
                WHEN numVotes IS NULL OR numVotes < 0 THEN 'bad_votes'
                WHEN ingestTime - eventTime > INTERVAL 2 HOUR THEN 'late'
           END AS reason
    FROM rating_feed
) WHERE reason IS NOT NULL
