WITH links AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst),
shared AS (
  SELECT a.src AS account_id, b.dst AS suggested_id, count(*) AS via
  FROM links a JOIN links b ON a.dst = b.src
  WHERE a.src <> b.dst
    AND a.src IN (SELECT account_id FROM accounts) AND b.dst IN (SELECT account_id FROM accounts)
    AND NOT EXISTS (SELECT 1 FROM links l WHERE l.src = a.src AND l.dst = b.dst)
  GROUP BY ALL)
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY via DESC, suggested_id) AS rank, suggested_id, via
FROM shared QUALIFY rank <= 10
