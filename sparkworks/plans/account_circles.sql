-- How many contacts of each account are in contact with each other.
WITH links AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM follows WHERE src <> dst),
ends AS (SELECT a AS id, b AS other FROM links UNION ALL SELECT b, a FROM links),
contacts AS (SELECT id, count(*) AS contacts FROM ends GROUP BY id),
triangles AS (SELECT x.id, count(*) AS triangles FROM ends x JOIN ends y ON x.id = y.id AND x.other < y.other
              JOIN links ON links.a = x.other AND links.b = y.other GROUP BY x.id),
ids AS (SELECT account_id AS id FROM accounts UNION SELECT src FROM follows UNION SELECT dst FROM follows)
SELECT id, coalesce(contacts, 0) AS contacts, coalesce(triangles, 0) AS triangles,
  CASE WHEN contacts > 1 THEN coalesce(triangles, 0) / (contacts * (contacts - 1) / 2) END AS closeness
FROM ids LEFT JOIN contacts USING (id) LEFT JOIN triangles USING (id) WHERE id IS NOT NULL
