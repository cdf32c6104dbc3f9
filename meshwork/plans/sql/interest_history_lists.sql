-- Each user's interest lines in feed order; replays once.
WITH d AS (SELECT DISTINCT user_id, interest, seq FROM user_interests)
SELECT user_id, list(interest ORDER BY seq) AS history, count(*)::INT AS n_lines FROM d GROUP BY user_id
