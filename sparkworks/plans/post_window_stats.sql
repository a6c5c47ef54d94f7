-- Distinct posts per 5-hour window ending on a multiple of 2 hours, with share extremes.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at) AS rn,
                     count(*) OVER (PARTITION BY post_id) AS deliveries FROM posts) WHERE rn = 1),
w AS (
  SELECT post_id, shares, (epoch_us(created_at) // 7200000000 + 1 + k) * 7200000000 AS end_us, epoch_us(created_at) AS t
  FROM d, (SELECT unnest(range(0, 3)) AS k))
SELECT to_timestamp((end_us - 18000000000) / 1000000) AS window_start, to_timestamp(end_us / 1000000) AS window_end,
       count(*) AS posts, min(shares) AS min_shares, max(shares) AS max_shares
FROM w WHERE end_us - 18000000000 <= t GROUP BY end_us
