-- Each user's ten best-rated films, later ratings first on ties, then by film id.
WITH v AS (SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, rated_at DESC, item_id) AS rk FROM v)
SELECT r.user_id, CAST(r.rk AS INTEGER) AS rank, r.item_id, r.rating, r.rated_at, m.title
FROM r LEFT JOIN movies m USING (item_id) WHERE r.rk <= 10
