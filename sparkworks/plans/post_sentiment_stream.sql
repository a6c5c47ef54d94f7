-- Lexicon score and polarity of each distinct post.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at) AS rn,
                     count(*) OVER (PARTITION BY post_id) AS deliveries FROM posts) WHERE rn = 1),
signs AS (SELECT word, CASE WHEN bool_or(polarity = 'positive') THEN 1 ELSE -1 END AS sign FROM lexicon
    WHERE word <> '' AND regexp_full_match(word, '[a-z]+') AND polarity IN ('positive', 'negative') GROUP BY word),
tok AS (SELECT post_id, unnest(list_filter(list_transform(string_split(coalesce(text, ''), ' '), lambda t: lower(t)), lambda t: regexp_full_match(t, '[a-z]+'))) AS word FROM d),
s AS (SELECT post_id, sum(sign) AS score FROM tok JOIN signs USING (word) GROUP BY post_id),
sc AS (SELECT d.post_id, d.account_id, d.created_at, CAST(coalesce(s.score, 0) AS INTEGER) AS score FROM d LEFT JOIN s USING (post_id))
SELECT post_id, account_id, created_at, score,
  CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' ELSE 'neutral' END AS polarity
FROM sc
