WITH ends AS (
  SELECT unnest(generate_series(
    time_bucket(INTERVAL 2 HOURS, min(received_at)::TIMESTAMP, TIMESTAMP '1970-01-01') + INTERVAL 2 HOURS,
    time_bucket(INTERVAL 2 HOURS, max(received_at)::TIMESTAMP, TIMESTAMP '1970-01-01') + INTERVAL 6 HOURS,
    INTERVAL 2 HOURS)) AS window_end FROM posts),
arrivals AS (
  SELECT received_at::TIMESTAMP AS arrived, shares,
         row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1 AS new
  FROM posts),
windows AS (
  SELECT window_end - INTERVAL 5 HOURS AS window_start, window_end, count(arrived) AS deliveries,
         count(arrived) FILTER (new) AS new_posts, min(shares) AS min_shares, max(shares) AS max_shares
  FROM ends LEFT JOIN arrivals ON arrived >= window_end - INTERVAL 5 HOURS AND arrived < window_end GROUP BY window_end)
SELECT * FROM windows
WHERE window_end BETWEEN (SELECT min(window_end) FROM windows WHERE deliveries > 0)
                     AND (SELECT max(window_end) FROM windows WHERE deliveries > 0)
