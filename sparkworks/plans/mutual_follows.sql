-- Distinct follow pairs whose reverse pair also occurs.
SELECT src, dst FROM follows INTERSECT SELECT dst, src FROM follows
