-- One row per post: its earliest delivery and the number of deliveries.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at) AS rn,
                     count(*) OVER (PARTITION BY post_id) AS deliveries FROM posts) WHERE rn = 1)
SELECT post_id, account_id, created_at, received_at, lang, text, hashtags, shares, deliveries FROM d
