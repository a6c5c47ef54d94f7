-- Seeded 60/40 split of the usable mail lines, Naive Bayes fitted on the training part, test accuracy.
WITH v AS (
  SELECT line_no, CAST(f[1] AS DOUBLE) AS label, list_transform(f[2:], lambda x: CAST(x AS DOUBLE)) AS features
  FROM (SELECT line_no, string_split(regexp_replace(line, '^ +| +$', '', 'g'), ',') AS f FROM mail_lines)
  WHERE len(f) = 58 AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?')))),
u AS (SELECT *, CAST('0x' || substr(md5('split:42:' || CAST(line_no AS VARCHAR)), 1, 8) AS UBIGINT) / 4294967296.0 < 0.6 AS is_train
      FROM v WHERE list_bool_and(list_transform(features, lambda x: x >= 0))),
tr AS (SELECT * FROM u WHERE is_train),
te AS (SELECT * FROM u WHERE NOT is_train),
e AS (SELECT label, unnest(range(len(features))) AS feature, unnest(features) AS x FROM tr),
sums AS (SELECT label, feature, sum(x) AS sum_cj FROM e GROUP BY label, feature),
cls AS (SELECT label, count(*) AS n_c FROM tr GROUP BY label),
pc AS (SELECT label, sum(sum_cj) AS sum_c FROM sums GROUP BY label),
tot AS (SELECT count(*) AS n, count(DISTINCT label) AS c, max(len(features)) AS d FROM tr),
params AS (
  SELECT s.label, s.feature, (cls.n_c + 1.0) / (tot.n + tot.c) AS prior, (s.sum_cj + 1.0) / (pc.sum_c + tot.d) AS likelihood
  FROM sums s JOIN pc USING (label) JOIN cls USING (label) CROSS JOIN tot),
te_e AS (SELECT line_no, label, unnest(range(len(features))) AS feature, unnest(features) AS x FROM te),
sc AS (
  SELECT t.line_no, t.label, p.label AS cls, ln(any_value(p.prior)) + sum(t.x * ln(p.likelihood)) AS score
  FROM te_e t JOIN params p ON p.feature = t.feature GROUP BY t.line_no, t.label, p.label),
best AS (SELECT *, row_number() OVER (PARTITION BY line_no ORDER BY score DESC, cls) AS rn FROM sc)
SELECT (SELECT count(*) FROM tr) AS train_rows, (SELECT count(*) FROM te) AS test_rows,
       avg(CAST(cls = label AS DOUBLE)) AS accuracy
FROM best WHERE rn = 1
