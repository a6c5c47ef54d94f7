-- Each user's first ten ratings in time (then film id, rating) are test rows, the rest base.
WITH v AS (SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5),
s AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at, item_id, rating) AS seq FROM v)
SELECT user_id, item_id, rating, rated_at, CAST(seq AS INTEGER) AS seq,
       CASE WHEN seq BETWEEN 1 AND 10 THEN 'test' ELSE 'base' END AS split
FROM s
