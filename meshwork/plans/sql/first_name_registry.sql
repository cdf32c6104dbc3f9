-- First name line per member.
SELECT user_id, arg_min_null(first_name, seq) AS first_name, arg_min_null(last_name, seq) AS last_name, min(seq) AS seq
FROM members GROUP BY user_id
