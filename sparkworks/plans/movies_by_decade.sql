-- Films per release decade with their sorted ids.
SELECT CAST(floor(year(release_date) / 10) * 10 AS INTEGER) AS decade, count(*) AS films,
       list_sort(list(item_id)) AS item_ids
FROM movies GROUP BY 1
