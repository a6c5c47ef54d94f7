-- All ids of accounts and edge ends, with attributes when known and edge counts.
WITH ids AS (SELECT account_id AS id FROM accounts UNION SELECT src FROM follows UNION SELECT dst FROM follows),
i AS (SELECT dst AS id, count(*) AS n FROM follows GROUP BY dst),
o AS (SELECT src AS id, count(*) AS n FROM follows GROUP BY src)
SELECT ids.id, a.account_id IS NOT NULL AS known, a.handle, a.age, coalesce(i.n, 0) AS in_edges, coalesce(o.n, 0) AS out_edges
FROM ids LEFT JOIN accounts a ON a.account_id = ids.id LEFT JOIN i ON i.id = ids.id LEFT JOIN o ON o.id = ids.id
