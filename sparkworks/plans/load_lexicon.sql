-- Distinct non-empty lexicon entries, matchable if only a to z, in_both if listed twice.
WITH p AS (SELECT DISTINCT word, polarity FROM lexicon WHERE word <> '')
SELECT word, polarity, regexp_full_match(word, '[a-z]+') AS matchable, count(*) OVER (PARTITION BY word) > 1 AS in_both
FROM p
