-- Usable mail lines: exactly 58 decimal numbers, the label first.
SELECT line_no, CAST(f[1] AS DOUBLE) AS label, list_transform(f[2:], lambda x: CAST(x AS DOUBLE)) AS features
  FROM (SELECT line_no, string_split(regexp_replace(line, '^ +| +$', '', 'g'), ',') AS f FROM mail_lines)
  WHERE len(f) = 58 AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?')))
