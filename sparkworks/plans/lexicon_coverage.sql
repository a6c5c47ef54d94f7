-- Sentiment tokens per text source and how many the lexicon scores positive or negative.
WITH p AS (
  SELECT line_no, id, CAST(label_text AS INTEGER) AS label, text FROM (
    SELECT line_no, CASE WHEN starts_with(f1, '"') THEN regexp_replace(substr(f1, 2, length(f1) - 2), '\\(["\\])', '\1', 'g') ELSE f1 END AS id, CASE WHEN starts_with(f2, '"') THEN regexp_replace(substr(f2, 2, length(f2) - 2), '\\(["\\])', '\1', 'g') ELSE f2 END AS label_text, CASE WHEN starts_with(f3, '"') THEN regexp_replace(substr(f3, 2, length(f3) - 2), '\\(["\\])', '\1', 'g') ELSE f3 END AS text FROM (
      SELECT line_no, regexp_extract(line, '^("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)$', 1) AS f1, regexp_extract(line, '^("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)$', 2) AS f2,
             regexp_extract(line, '^("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)$', 3) AS f3
      FROM review_lines WHERE regexp_matches(line, '^("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)$')))
  WHERE regexp_full_match(label_text, '[+-]?[0-9]+') AND TRY_CAST(label_text AS INTEGER) IS NOT NULL),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at) AS rn FROM posts) WHERE rn = 1),
signs AS (SELECT word, CASE WHEN bool_or(polarity = 'positive') THEN 1 ELSE -1 END AS sign FROM lexicon
    WHERE word <> '' AND regexp_full_match(word, '[a-z]+') AND polarity IN ('positive', 'negative') GROUP BY word),
src AS (SELECT 'review' AS source, text FROM p UNION ALL SELECT 'post' AS source, text FROM d),
tok AS (SELECT source, unnest(list_filter(list_transform(string_split(coalesce(text, ''), ' '), lambda t: lower(t)), lambda t: regexp_full_match(t, '[a-z]+'))) AS word FROM src),
c AS (SELECT source, count(*) AS tokens, count(*) FILTER (WHERE sign = 1) AS positive_tokens,
             count(*) FILTER (WHERE sign = -1) AS negative_tokens
      FROM tok LEFT JOIN signs USING (word) GROUP BY source)
SELECT source, tokens, positive_tokens, negative_tokens,
       CASE WHEN tokens > 0 THEN (positive_tokens + negative_tokens) / tokens END AS coverage
FROM c
