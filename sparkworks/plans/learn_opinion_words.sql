-- Words that mark positive or negative reviews, by the odds of finding them there.
WITH p AS (
  SELECT line_no, id, CAST(label_text AS INTEGER) AS label, text FROM (
    SELECT line_no, CASE WHEN starts_with(f1, '"') THEN regexp_replace(substr(f1, 2, length(f1) - 2), '\\(["\\])', '\1', 'g') ELSE f1 END AS id, CASE WHEN starts_with(f2, '"') THEN regexp_replace(substr(f2, 2, length(f2) - 2), '\\(["\\])', '\1', 'g') ELSE f2 END AS label_text, CASE WHEN starts_with(f3, '"') THEN regexp_replace(substr(f3, 2, length(f3) - 2), '\\(["\\])', '\1', 'g') ELSE f3 END AS text FROM (
      SELECT line_no, regexp_extract(line, '^("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)$', 1) AS f1, regexp_extract(line, '^("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)$', 2) AS f2,
             regexp_extract(line, '^("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)$', 3) AS f3
      FROM review_lines WHERE regexp_matches(line, '^("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)$')))
  WHERE regexp_full_match(label_text, '[+-]?[0-9]+') AND TRY_CAST(label_text AS INTEGER) IS NOT NULL),
r AS (SELECT row_number() OVER () AS n, label, text FROM (SELECT DISTINCT label, text FROM p WHERE label IN (0, 1))),
tok AS (SELECT DISTINCT n, label, unnest(list_filter(list_transform(string_split(coalesce(text, ''), ' '), lambda t: lower(t)), lambda t: regexp_full_match(t, '[a-z]+'))) AS word FROM r),
w AS (SELECT word, count(*) FILTER (label = 1) AS p, count(*) FILTER (label = 0) AS n FROM tok GROUP BY word HAVING count(*) > 20),
o AS (SELECT word, p, n, p + 0.5::DOUBLE AS a, n + 0.5::DOUBLE AS b, (SELECT count(*) FROM r WHERE label = 1) - p + 0.5::DOUBLE AS c,
        (SELECT count(*) FROM r WHERE label = 0) - n + 0.5::DOUBLE AS d FROM w),
e AS (SELECT *, ln(a * d / (b * c)) AS log_odds, 3 * sqrt(1 / a + 1 / b + 1 / c + 1 / d) AS far FROM o),
l AS (SELECT word, CASE WHEN bool_or(polarity = 'positive') THEN 'positive' ELSE 'negative' END AS listed FROM lexicon GROUP BY word)
SELECT word, p AS positive_reviews, n AS negative_reviews, log_odds,
  CASE WHEN log_odds > far THEN 'positive' WHEN log_odds < -far THEN 'negative' ELSE 'neutral' END AS learned, listed
FROM e LEFT JOIN l USING (word)
