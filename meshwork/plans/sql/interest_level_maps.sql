-- Per user, each interest with its last stated non-null level.
WITH e AS (
  SELECT user_id, interest, arg_max_null(level, seq) AS level FROM user_interests WHERE level IS NOT NULL GROUP BY 1, 2
)
SELECT user_id, map_from_entries(list({'k': interest, 'v': level} ORDER BY interest)) AS interests,
       count(*)::INT AS n_interests
FROM e GROUP BY user_id
