-- Latest valid rating per (user, film); ties in time go to the larger rating.
WITH v AS (SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, item_id) AS n_ratings
  FROM v)
SELECT user_id, item_id, rating, rated_at, n_ratings FROM r WHERE rn = 1
