-- Whole-ranking MAP of the popularity ranking, each user's films as a set.
WITH v AS (SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5),
ranking AS (SELECT item_id, row_number() OVER (ORDER BY count(*) DESC, item_id) AS pos FROM v GROUP BY item_id),
a AS (SELECT DISTINCT user_id, item_id FROM v),
hits AS (SELECT a.user_id, r.pos, row_number() OVER (PARTITION BY a.user_id ORDER BY r.pos) AS h FROM a JOIN ranking r USING (item_id)),
ap AS (SELECT user_id, sum(h / pos) / count(*) AS ap FROM hits GROUP BY user_id)
SELECT count(*) AS users, avg(ap) AS map FROM ap
