-- Weak components of the follow graph by label propagation, with sizes.
WITH RECURSIVE
ids AS (SELECT account_id AS id FROM accounts UNION SELECT src FROM follows UNION SELECT dst FROM follows),
e AS (SELECT src AS a, dst AS b FROM follows UNION SELECT dst, src FROM follows),
lab(id, comp) AS (SELECT id, id FROM ids UNION SELECT e.b, lab.comp FROM lab JOIN e ON e.a = lab.id),
c AS (SELECT id, min(comp) AS component FROM lab GROUP BY id)
SELECT id, component, count(*) OVER (PARTITION BY component) AS size FROM c
