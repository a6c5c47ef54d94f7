-- Per account: age, degrees, balance, oldest known follower and mean follower age.
WITH i AS (SELECT dst AS id, count(*) AS n FROM follows GROUP BY dst),
o AS (SELECT src AS id, count(*) AS n FROM follows GROUP BY src),
aged AS (SELECT f.dst AS id, f.src, a.age FROM follows f JOIN accounts a ON a.account_id = f.src WHERE a.age IS NOT NULL),
best AS (SELECT id, src, age, row_number() OVER (PARTITION BY id ORDER BY age DESC, src) AS rn FROM aged),
m AS (SELECT id, avg(age) AS mean_follower_age FROM aged GROUP BY id)
SELECT a.account_id, a.age, coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) AS out_degree,
       coalesce(i.n, 0) = coalesce(o.n, 0) AS balanced, b.src AS oldest_follower_id, b.age AS oldest_follower_age,
       m.mean_follower_age
FROM accounts a LEFT JOIN i ON i.id = a.account_id LEFT JOIN o ON o.id = a.account_id
LEFT JOIN best b ON b.id = a.account_id AND b.rn = 1 LEFT JOIN m ON m.id = a.account_id
