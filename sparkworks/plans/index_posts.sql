-- 0-based position of every post row by creation time, post id, delivery time.
SELECT row_number() OVER (ORDER BY created_at, post_id, received_at) - 1 AS idx, post_id, received_at FROM posts
