-- Per followed id: incoming edges, weight sum and maximum.
SELECT dst AS id, count(*) AS in_edges, CAST(sum(weight) AS BIGINT) AS weight_total, max(weight) AS max_weight
FROM follows GROUP BY dst
