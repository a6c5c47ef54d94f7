-- Weak components of the subgraph of accounts aged 30 or more.
WITH RECURSIVE
v AS (SELECT account_id FROM accounts WHERE age >= 30),
e0 AS (SELECT src, dst FROM follows WHERE src IN (SELECT account_id FROM v) AND dst IN (SELECT account_id FROM v)),
e AS (SELECT src AS a, dst AS b FROM e0 UNION SELECT dst, src FROM e0),
lab(id, comp) AS (SELECT account_id, account_id FROM v UNION SELECT e.b, lab.comp FROM lab JOIN e ON e.a = lab.id)
SELECT id AS account_id, min(comp) AS component FROM lab GROUP BY id
