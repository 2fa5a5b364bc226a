-- Late rating updates, each with the rating that held when it arrived.
WITH valid AS (
    SELECT DISTINCT seq, tconst, averageRating, eventTime, ingestTime FROM rating_feed
    WHERE tconst IS NOT NULL AND tconst NOT IN ('\N', '') AND averageRating BETWEEN 1.0 AND 10.0
      AND numVotes >= 0 AND eventTime IS NOT NULL
),
held AS (
    SELECT late.seq, earlier.seq AS held_seq, earlier.averageRating AS held_rating, earlier.eventTime AS held_since
    FROM valid late JOIN valid earlier ON earlier.tconst = late.tconst AND earlier.ingestTime < late.ingestTime
    WHERE late.ingestTime > late.eventTime + INTERVAL 2 HOURS
    QUALIFY row_number() OVER (PARTITION BY late.seq ORDER BY earlier.eventTime DESC, earlier.seq DESC) = 1
)
SELECT v.seq, v.tconst, v.eventTime, v.ingestTime, v.averageRating,
       CASE WHEN h.seq IS NOT NULL THEN h.held_rating
            WHEN regexp_full_match(r.averageRating, '[0-9]+(\.[0-9])?')
            THEN CAST(TRY_CAST(r.averageRating AS DECIMAL(3,1)) AS DOUBLE) END AS held_rating,
       h.held_since,
       coalesce(h.held_since > v.eventTime OR (h.held_since = v.eventTime AND h.held_seq > v.seq), false) AS outdated
FROM valid v LEFT JOIN held h ON h.seq = v.seq LEFT JOIN title_ratings r ON r.tconst = v.tconst
WHERE v.ingestTime > v.eventTime + INTERVAL 2 HOURS
