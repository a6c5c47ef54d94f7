-- Error of the per-film mean rating as a prediction of every valid rating.
WITH v AS (SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5),
p AS (SELECT rating, avg(rating) OVER (PARTITION BY item_id) AS prediction FROM v)
SELECT count(*) AS rows, avg((prediction - rating) ^ 2) AS mse, sqrt(avg((prediction - rating) ^ 2)) AS rmse,
       avg(abs(prediction - rating)) AS mae
FROM p
