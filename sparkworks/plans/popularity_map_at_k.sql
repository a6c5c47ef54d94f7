-- MAP at 10 and 2000 of the shared popularity ranking against each user's rated films.
WITH v AS (SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5),
ranking AS (SELECT item_id, row_number() OVER (ORDER BY count(*) DESC, item_id) AS pos FROM v GROUP BY item_id),
ks AS (SELECT unnest([10, 2000]) AS k),
sizes AS (SELECT user_id, count(*) AS n_actual FROM v GROUP BY user_id),
hits AS (
  SELECT ks.k, a.user_id, r.pos, row_number() OVER (PARTITION BY ks.k, a.user_id ORDER BY r.pos) AS h
  FROM (SELECT DISTINCT user_id, item_id FROM v) a JOIN ranking r USING (item_id) JOIN ks ON r.pos <= ks.k),
scores AS (SELECT k, user_id, sum(h / pos) AS score FROM hits GROUP BY k, user_id),
ap AS (
  SELECT ks.k, s.user_id, coalesce(sc.score, 0) / least(s.n_actual, ks.k) AS ap
  FROM sizes s CROSS JOIN ks LEFT JOIN scores sc ON sc.user_id = s.user_id AND sc.k = ks.k)
SELECT CAST(k AS INTEGER) AS k, count(*) AS users, avg(ap) AS map FROM ap GROUP BY k
