-- Accounts whose number of incoming edges equals the number of outgoing edges.
WITH i AS (SELECT dst AS id, count(*) AS n FROM follows GROUP BY dst),
o AS (SELECT src AS id, count(*) AS n FROM follows GROUP BY src)
SELECT a.account_id, a.handle, a.age, coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) AS out_degree
FROM accounts a LEFT JOIN i ON i.id = a.account_id LEFT JOIN o ON o.id = a.account_id
WHERE coalesce(i.n, 0) = coalesce(o.n, 0)
