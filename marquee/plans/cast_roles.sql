-- Acting credits with known title, person and characters.
SELECT n.primaryName, b.primaryTitle, p.characters
FROM title_principals p
JOIN title_basics b ON b.tconst = p.tconst
JOIN name_basics n ON n.nconst = p.nconst
WHERE p.category IN ('actor', 'actress')
  AND p.characters IS NOT NULL AND p.characters <> '\N'
