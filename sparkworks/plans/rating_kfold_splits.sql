-- Five contiguous folds of the time order of the valid ratings.
WITH v AS (SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5),
i AS (SELECT *, row_number() OVER (ORDER BY rated_at, user_id, item_id, rating) - 1 AS idx, count(*) OVER () AS n FROM v)
SELECT user_id, item_id, rating, rated_at, CAST(floor(idx * 5 / n) + 1 AS INTEGER) AS fold FROM i
