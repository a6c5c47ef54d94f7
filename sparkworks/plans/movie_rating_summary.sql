-- Per film in the catalogue or the ratings: counts, distinct raters, mean rating.
WITH v AS (SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5),
s AS (SELECT item_id, count(*) AS n, count(DISTINCT user_id) AS raters, avg(rating) AS mean_rating FROM v GROUP BY item_id)
SELECT coalesce(m.item_id, s.item_id) AS item_id, m.title, m.item_id IS NOT NULL AS in_catalog,
       coalesce(s.n, 0) AS n_ratings, coalesce(s.raters, 0) AS raters, s.mean_rating
FROM movies m FULL OUTER JOIN s ON m.item_id = s.item_id
