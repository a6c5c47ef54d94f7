-- Rows, largest discount and population deviation of discount per stored state.
SELECT state, count(*) AS patrons, max(discount) AS max_discount, stddev_pop(discount) AS discount_stddev
FROM patrons GROUP BY state
