-- Every follow edge with both ends' handle and age.
SELECT f.src, s.handle AS src_handle, s.age AS src_age, f.dst, d.handle AS dst_handle, d.age AS dst_age,
       f.weight, f.followed_at
FROM follows f LEFT JOIN accounts s ON s.account_id = f.src LEFT JOIN accounts d ON d.account_id = f.dst
