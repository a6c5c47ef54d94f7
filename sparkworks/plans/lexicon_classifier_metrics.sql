-- Accuracy, class-0 rates and ROC / PR areas of the lexicon predictor.
WITH p AS (
  SELECT line_no, id, CAST(label_text AS INTEGER) AS label, text FROM (
    SELECT line_no, CASE WHEN starts_with(f1, '"') THEN regexp_replace(substr(f1, 2, length(f1) - 2), '\\(["\\])', '\1', 'g') ELSE f1 END AS id, CASE WHEN starts_with(f2, '"') THEN regexp_replace(substr(f2, 2, length(f2) - 2), '\\(["\\])', '\1', 'g') ELSE f2 END AS label_text, CASE WHEN starts_with(f3, '"') THEN regexp_replace(substr(f3, 2, length(f3) - 2), '\\(["\\])', '\1', 'g') ELSE f3 END AS text FROM (
      SELECT line_no, regexp_extract(line, '^("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)$', 1) AS f1, regexp_extract(line, '^("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)$', 2) AS f2,
             regexp_extract(line, '^("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)$', 3) AS f3
      FROM review_lines WHERE regexp_matches(line, '^("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)$')))
  WHERE regexp_full_match(label_text, '[+-]?[0-9]+') AND TRY_CAST(label_text AS INTEGER) IS NOT NULL),
signs AS (SELECT word, CASE WHEN bool_or(polarity = 'positive') THEN 1 ELSE -1 END AS sign FROM lexicon
    WHERE word <> '' AND regexp_full_match(word, '[a-z]+') AND polarity IN ('positive', 'negative') GROUP BY word),
tok AS (SELECT line_no, unnest(list_filter(list_transform(string_split(coalesce(text, ''), ' '), lambda t: lower(t)), lambda t: regexp_full_match(t, '[a-z]+'))) AS word FROM p),
s AS (SELECT line_no, sum(sign) AS score FROM tok JOIN signs USING (word) GROUP BY line_no),
r AS (SELECT p.line_no, p.label, CAST(coalesce(s.score, 0) AS INTEGER) AS score,
             CAST(coalesce(s.score, 0) > 0 AS INTEGER) AS predicted
      FROM p LEFT JOIN s USING (line_no)),
c AS (SELECT count(*) AS t,
        count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp, count(*) FILTER (WHERE label <> 1 AND predicted = 1) AS fp,
        count(*) FILTER (WHERE label = 1 AND predicted <> 1) AS fn, count(*) FILTER (WHERE label <> 1 AND predicted <> 1) AS tn
      FROM r),
q AS (SELECT *, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS r1, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS tnr,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS p1, CASE WHEN t > 0 THEN (tp + fn) / t END AS base FROM c)
SELECT t AS rows, CASE WHEN t > 0 THEN (tp + tn) / t END AS accuracy, tnr AS class0_tpr,
       CASE WHEN tp + fn > 0 THEN fn / (tp + fn) END AS class0_fpr, (r1 + tnr) / 2 AS area_under_roc,
       CASE WHEN tp + fp = 0 THEN base ELSE p1 * r1 + (1 - r1) * (p1 + base) / 2 END AS area_under_pr
FROM q
