-- People credited under two or more categories on one title.
SELECT tconst, nconst, count(DISTINCT category) AS categories,
       array_to_string(list_sort(list_distinct(list(category))), ',') AS category_list
FROM title_principals GROUP BY tconst, nconst
HAVING count(DISTINCT category) >= 2
