-- Per user, each skill with its last stated non-null level.
WITH e AS (
  SELECT user_id, skill, arg_max_null(level, seq) AS level FROM user_skills WHERE level IS NOT NULL GROUP BY 1, 2
)
SELECT user_id, map_from_entries(list({'k': skill, 'v': level} ORDER BY skill)) AS skills, count(*)::INT AS n_skills
FROM e GROUP BY user_id
