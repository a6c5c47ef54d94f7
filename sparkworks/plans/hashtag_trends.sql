WITH unique_posts AS (
  SELECT post_id, min(created_at) AS created_at, any_value(text) AS text, any_value(hashtags) AS hashtags
  FROM posts GROUP BY post_id),
signs AS (
  SELECT word, CASE WHEN bool_or(polarity = 'positive') THEN 1 ELSE -1 END AS sign
  FROM lexicon GROUP BY word),
scores AS (
  SELECT post_id, sum(sign) AS score
  FROM (SELECT post_id, unnest(string_split(lower(text), ' ')) AS word FROM unique_posts) JOIN signs USING (word)
  WHERE regexp_full_match(word, '[a-z]+') GROUP BY post_id),
tags AS (SELECT DISTINCT post_id, created_at::DATE AS day, lower(unnest(hashtags)) AS hashtag FROM unique_posts),
used AS (
  SELECT day, hashtag, count(*) AS posts, avg(coalesce(score, 0)) AS mean_score
  FROM tags LEFT JOIN scores USING (post_id) WHERE hashtag <> '' GROUP BY day, hashtag)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY posts DESC, hashtag) AS rank, hashtag, posts, mean_score
FROM used QUALIFY rank <= 10
