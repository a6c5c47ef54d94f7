-- Each user's rated film ids, sorted, repeats kept.
WITH v AS (SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5)
SELECT user_id, count(*) AS n, list_sort(list(item_id)) AS items FROM v GROUP BY user_id
