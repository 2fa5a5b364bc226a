-- Per credited person: distinct titles, active years, mean rating and best-rated title.
WITH work AS (SELECT DISTINCT nconst, tconst FROM title_principals),
rated AS (
    SELECT tconst,
           CASE WHEN regexp_full_match(averageRating, '[0-9]+(\.[0-9])?')
                THEN CAST(TRY_CAST(averageRating AS DECIMAL(3,1)) AS DOUBLE) END AS rating,
           CASE WHEN regexp_full_match(numVotes, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(numVotes) AS INTEGER) END AS votes
    FROM title_ratings
),
facts AS (
    SELECT w.nconst, w.tconst, r.rating, r.votes,
           CASE WHEN regexp_full_match(b.startYear, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(b.startYear) AS INTEGER) END AS year
    FROM work w LEFT JOIN title_basics b USING (tconst) LEFT JOIN rated r ON r.tconst = w.tconst
),
best AS (
    SELECT nconst, tconst FROM facts WHERE rating IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY nconst ORDER BY rating DESC, votes DESC NULLS LAST, tconst) = 1
)
SELECT f.nconst, any_value(n.primaryName) AS primaryName, count(*) AS titles, min(year) AS first_year,
       max(year) AS last_year, count(rating) AS rated,
       CASE WHEN count(rating) > 0 THEN sum(CAST(round(rating * 10) AS BIGINT)) / (10.0 * count(rating)) END::DOUBLE AS mean_rating,
       any_value(best.tconst) AS best_tconst
FROM facts f LEFT JOIN name_basics n ON n.nconst = f.nconst LEFT JOIN best ON best.nconst = f.nconst
GROUP BY f.nconst
