-- Follow rows between accounts aged 30 or more.
SELECT src, dst, weight, followed_at FROM follows
WHERE src IN (SELECT account_id FROM accounts WHERE age >= 30) AND dst IN (SELECT account_id FROM accounts WHERE age >= 30)
