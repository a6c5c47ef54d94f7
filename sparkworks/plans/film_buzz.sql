-- Each day's posts that mention a film's title, found by comparing every post with every title.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at) AS rn,
                     count(*) OVER (PARTITION BY post_id) AS deliveries FROM posts) WHERE rn = 1),
signs AS (SELECT word, CASE WHEN bool_or(polarity = 'positive') THEN 1 ELSE -1 END AS sign FROM lexicon
    WHERE word <> '' AND regexp_full_match(word, '[a-z]+') AND polarity IN ('positive', 'negative') GROUP BY word),
tok AS (SELECT post_id, unnest(list_filter(list_transform(string_split(coalesce(text, ''), ' '), lambda t: lower(t)), lambda t: regexp_full_match(t, '[a-z]+'))) AS word FROM d),
s AS (SELECT post_id, sum(sign) AS score FROM tok JOIN signs USING (word) GROUP BY post_id),
sc AS (SELECT d.post_id, d.account_id, d.created_at, CAST(coalesce(s.score, 0) AS INTEGER) AS score FROM d LEFT JOIN s USING (post_id)),
named AS (SELECT DISTINCT item_id, regexp_replace(regexp_replace(title, '\s+$', ''), '\s*\([0-9]{4}\)$', '') AS name FROM movies),
films AS (SELECT item_id, array_to_string(list_transform(regexp_extract_all(
    CASE WHEN name LIKE '%, The' THEN 'The ' || left(name, length(name) - 5) ELSE name END, '[\p{L}\p{Nd}]+'), lambda w: lower(w)), ' ') AS phrase FROM named),
said AS (SELECT post_id, ' ' || array_to_string(list_transform(regexp_extract_all(text, '[\p{L}\p{Nd}]+'), lambda w: lower(w)), ' ') || ' ' AS line FROM d)
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, item_id, count(*) AS posts, count(DISTINCT account_id) AS authors, avg(score) AS mean_score
FROM said JOIN films ON phrase <> '' AND contains(line, ' ' || phrase || ' ') JOIN sc USING (post_id)
GROUP BY ALL
