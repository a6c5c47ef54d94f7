-- The ten films with most valid ratings, with title and mean rating.
WITH v AS (SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5),
s AS (SELECT item_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM v GROUP BY item_id),
r AS (SELECT *, row_number() OVER (ORDER BY n_ratings DESC, item_id) AS rk FROM s)
SELECT CAST(rk AS INTEGER) AS rank, r.item_id, m.title, r.n_ratings, r.mean_rating
FROM r LEFT JOIN movies m USING (item_id) WHERE rk <= 10
