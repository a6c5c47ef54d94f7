-- Normalised review text (placeholders for emoticons, URLs, e-mails, currency, numbers).
WITH p AS (
  SELECT line_no, id, CAST(label_text AS INTEGER) AS label, text FROM (
    SELECT line_no, CASE WHEN starts_with(f1, '"') THEN regexp_replace(substr(f1, 2, length(f1) - 2), '\\(["\\])', '\1', 'g') ELSE f1 END AS id, CASE WHEN starts_with(f2, '"') THEN regexp_replace(substr(f2, 2, length(f2) - 2), '\\(["\\])', '\1', 'g') ELSE f2 END AS label_text, CASE WHEN starts_with(f3, '"') THEN regexp_replace(substr(f3, 2, length(f3) - 2), '\\(["\\])', '\1', 'g') ELSE f3 END AS text FROM (
      SELECT line_no, regexp_extract(line, '^("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)$', 1) AS f1, regexp_extract(line, '^("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)$', 2) AS f2,
             regexp_extract(line, '^("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)$', 3) AS f3
      FROM review_lines WHERE regexp_matches(line, '^("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)\t("(?:[^"\\]|\\[\s\S])*"|[^\t"]*)$')))
  WHERE regexp_full_match(label_text, '[+-]?[0-9]+') AND TRY_CAST(label_text AS INTEGER) IS NOT NULL)
SELECT line_no, label,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(text), ':-\)|:\)|:D|:o\)|:\]|:3|:c\)|:>|=\]|8\)', ' normalizedemonicon ', 'g'), '(http://|https://)?www\.\w+?\.(de|com|co.uk)', ' normalizedurl ', 'g'), '\w+(\.|-)*\w+@.*\.(com|de|uk)', ' normalizedemailadress ', 'g'), '[$€£]', ' normalizedcurrencysymbol ', 'g'), '&(lt|gt|amp|cent|pound|yen|euro|copy|reg);', '', 'g'), '\d+', ' normalizednumber ', 'g'), '[.,:\-!?\n\t%#*|=()"></]', ' ', 'g'), ' +', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS cleaned
FROM p
