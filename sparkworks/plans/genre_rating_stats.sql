-- Per genre: films, ratings of those films and their mean.
WITH v AS (SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5),
g AS (SELECT DISTINCT item_id, unnest(genres) AS genre FROM movies),
f AS (SELECT item_id, count(*) AS n, sum(rating) AS s FROM v GROUP BY item_id)
SELECT genre, count(*) AS films, CAST(coalesce(sum(f.n), 0) AS BIGINT) AS n_ratings, sum(f.s) / sum(f.n) AS mean_rating
FROM g LEFT JOIN f USING (item_id) GROUP BY genre
