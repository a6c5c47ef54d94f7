-- Multinomial Naive Bayes priors and likelihoods (smoothing 1) from all usable lines.
WITH v AS (
  SELECT line_no, CAST(f[1] AS DOUBLE) AS label, list_transform(f[2:], lambda x: CAST(x AS DOUBLE)) AS features
  FROM (SELECT line_no, string_split(regexp_replace(line, '^ +| +$', '', 'g'), ',') AS f FROM mail_lines)
  WHERE len(f) = 58 AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?')))),
u AS (SELECT * FROM v WHERE list_bool_and(list_transform(features, lambda x: x >= 0))),
e AS (SELECT line_no, label, unnest(range(len(features))) AS feature, unnest(features) AS x FROM u),
sums AS (SELECT label, feature, sum(x) AS sum_cj FROM e GROUP BY label, feature),
cls AS (SELECT label, count(*) AS n_c FROM u GROUP BY label),
pc AS (SELECT label, sum(sum_cj) AS sum_c FROM sums GROUP BY label),
tot AS (SELECT count(*) AS n, count(DISTINCT label) AS c, max(len(features)) AS d FROM u),
params AS (
  SELECT s.label, CAST(s.feature AS INTEGER) AS feature, (cls.n_c + 1.0) / (tot.n + tot.c) AS prior,
         (s.sum_cj + 1.0) / (pc.sum_c + tot.d) AS likelihood
  FROM sums s JOIN pc USING (label) JOIN cls USING (label) CROSS JOIN tot)
SELECT label, feature, prior, likelihood FROM params
