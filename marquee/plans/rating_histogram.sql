-- Rated rows per rating value, their summed votes and share of all rows.
WITH r AS (
    SELECT CASE WHEN regexp_full_match(averageRating, '[0-9]+(\.[0-9])?') THEN CAST(TRY_CAST(averageRating AS DECIMAL(3,1)) AS DOUBLE) END AS rating, CAST(CASE WHEN regexp_full_match(numVotes, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(numVotes) AS INTEGER) END AS BIGINT) AS votes FROM title_ratings
)
SELECT rating, count(*) AS titles, CAST(coalesce(sum(votes), 0) AS BIGINT) AS votes,
       count(*) / sum(count(*)) OVER () AS share
FROM r GROUP BY rating
