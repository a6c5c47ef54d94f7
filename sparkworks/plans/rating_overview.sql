-- Raw and valid row counts with min, max, total and mean of the valid ratings.
WITH v AS (SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5)
SELECT (SELECT count(*) FROM ratings) AS raw_rows, count(*) AS valid_rows, min(rating) AS min_rating,
       max(rating) AS max_rating, sum(rating) AS sum_rating, avg(rating) AS mean_rating
FROM v
