-- Member-interest edges with the last stated level.
WITH interested_in AS (
  SELECT user_id, lower(interest) AS interest, arg_max_null(level, seq) AS level FROM user_interests
  WHERE user_id IN (SELECT user_id FROM members) GROUP BY 1, 2
) SELECT user_id, interest, level FROM interested_in
