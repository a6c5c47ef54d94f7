-- Letter-only lower-case tokens of each distinct post.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at) AS rn,
                     count(*) OVER (PARTITION BY post_id) AS deliveries FROM posts) WHERE rn = 1)
SELECT post_id, list_filter(list_transform(string_split(coalesce(text, ''), ' '), lambda t: lower(t)), lambda t: regexp_full_match(t, '[a-z]+')) AS tokens FROM d
