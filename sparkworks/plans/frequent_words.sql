-- Words of the raw dump (runs of non-whitespace) occurring more than 20 times, ranked.
WITH w AS (SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f\x0B]+')) AS word FROM review_lines),
c AS (SELECT word, count(*) AS n FROM w WHERE word <> '' GROUP BY word HAVING count(*) > 20)
SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank FROM c
