-- Follow pairs (every copy) whose reverse pair never occurs.
SELECT f.src, f.dst FROM follows f
WHERE NOT EXISTS (SELECT 1 FROM follows r WHERE r.src = f.dst AND r.dst = f.src)
