-- Per account: distinct posts, their lexicon scores, signed post counts and followers.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at) AS rn,
                     count(*) OVER (PARTITION BY post_id) AS deliveries FROM posts) WHERE rn = 1),
signs AS (SELECT word, CASE WHEN bool_or(polarity = 'positive') THEN 1 ELSE -1 END AS sign FROM lexicon
    WHERE word <> '' AND regexp_full_match(word, '[a-z]+') AND polarity IN ('positive', 'negative') GROUP BY word),
tok AS (SELECT post_id, unnest(list_filter(list_transform(string_split(coalesce(text, ''), ' '), lambda t: lower(t)), lambda t: regexp_full_match(t, '[a-z]+'))) AS word FROM d),
s AS (SELECT post_id, sum(sign) AS score FROM tok JOIN signs USING (word) GROUP BY post_id),
sc AS (SELECT d.post_id, d.account_id, d.created_at, CAST(coalesce(s.score, 0) AS INTEGER) AS score FROM d LEFT JOIN s USING (post_id)),
pa AS (SELECT account_id, count(*) AS posts, sum(score) AS total, count(*) FILTER (WHERE score > 0) AS pos,
              count(*) FILTER (WHERE score < 0) AS neg FROM sc GROUP BY account_id),
fo AS (SELECT dst AS account_id, count(DISTINCT src) AS followers FROM follows GROUP BY dst)
SELECT a.account_id, coalesce(pa.posts, 0) AS posts, CAST(coalesce(pa.total, 0) AS BIGINT) AS total_score,
       CASE WHEN pa.posts > 0 THEN pa.total / pa.posts END AS mean_score, coalesce(pa.pos, 0) AS positive_posts,
       coalesce(pa.neg, 0) AS negative_posts, coalesce(fo.followers, 0) AS followers
FROM accounts a LEFT JOIN pa USING (account_id) LEFT JOIN fo USING (account_id)
