-- Every valid rating of the most active user, with titles and the user's count.
WITH v AS (SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5),
u AS (SELECT user_id FROM v GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT v.user_id, v.item_id, v.rating, v.rated_at, m.title, count(*) OVER () AS n_user_ratings
FROM v JOIN u USING (user_id) LEFT JOIN movies m USING (item_id)
