-- Letter-only tokens of three or more characters per review, lower-cased.
WITH p AS (
  SELECT line_no, id, CAST(label_text AS INTEGER) AS label, text FROM (
    SELECT line_no, CASE WHEN starts_with(f1, '"') THEN regexp_replace(substr(f1, 2, length(f1) - 2), '\\(["\\])', '\1', 'g') ELSE f1 END AS id, CASE WHEN starts_with(f2, '"') THEN regexp_replace(substr(f2, 2, length(f2) - 2), '\\(["\\])', '\1', 'g') ELSE f2 END AS label_text, CASE WHEN starts_with(f3, '"') THEN regexp_replace(substr(f3, 2, length(f3) - 2), '\\(["\\])', '\1', 'g') ELSE f3 END AS text FROM (
      SELECT line_no, regexp_extract(line, '^("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)$', 1) AS f1, regexp_extract(line, '^("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)$', 2) AS f2,
             regexp_extract(line, '^("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)$', 3) AS f3
      FROM review_lines WHERE regexp_matches(line, '^("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)$')))
  WHERE regexp_full_match(label_text, '[+-]?[0-9]+') AND TRY_CAST(label_text AS INTEGER) IS NOT NULL),
t AS (SELECT line_no, label, list_transform(list_filter(regexp_extract_all(text, '[\p{L}\p{Nd}]+'), lambda t: regexp_full_match(t, '\p{L}+') AND length(t) >= 3), lambda t: lower(t)) AS tokens FROM p)
SELECT line_no, label, tokens FROM t
