-- Every acquaintance between members with both first-stated names.
WITH first_names AS (
  SELECT user_id, arg_min_null(first_name, seq) AS first_name, arg_min_null(last_name, seq) AS last_name
  FROM members GROUP BY user_id
)
SELECT a.src_user_id, s.first_name AS src_first_name, s.last_name AS src_last_name, a.since,
       a.dst_user_id, d.first_name AS dst_first_name, d.last_name AS dst_last_name
FROM acquaintances a JOIN first_names s ON s.user_id = a.src_user_id JOIN first_names d ON d.user_id = a.dst_user_id
