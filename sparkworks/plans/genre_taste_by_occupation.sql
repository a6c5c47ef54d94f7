WITH latest AS (
  SELECT user_id, item_id, arg_max(rating, (rated_at, rating)) AS rating
  FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY ALL),
counted AS (
  SELECT lower(trim(r.occupation)) AS occupation, g.genre, l.user_id, l.rating
  FROM latest l JOIN raters r USING (user_id)
  JOIN (SELECT item_id, unnest(list_distinct(genres)) AS genre FROM movies) g USING (item_id)),
by_genre AS (SELECT genre, avg(rating) AS genre_mean FROM counted GROUP BY genre)
SELECT occupation, genre, count(DISTINCT user_id) AS n_raters, count(*) AS n_ratings, avg(rating) AS mean_rating,
       any_value(genre_mean) AS genre_mean
FROM counted JOIN by_genre USING (genre) GROUP BY occupation, genre
