-- Long form of every profile, one row per non-null attribute.
WITH keys AS (
  SELECT user_id FROM members UNION SELECT user_id FROM employment UNION SELECT user_id FROM user_projects
  UNION SELECT user_id FROM user_skills UNION SELECT user_id FROM user_interests
),
p_names AS (
  SELECT user_id, arg_min_null(first_name, seq) AS first_name, arg_min_null(last_name, seq) AS last_name
  FROM members GROUP BY user_id
),
p_org AS (
  SELECT user_id, arg_max_null(organization, seq) AS organization, arg_max_null(organization_type, seq) AS organization_type
  FROM employment GROUP BY user_id
),
p_proj AS (SELECT user_id, list_sort(list(DISTINCT project)) AS projects FROM user_projects GROUP BY user_id),
p_skill_e AS (
  SELECT user_id, skill AS name, arg_max_null(level, seq) AS level FROM user_skills WHERE level IS NOT NULL GROUP BY 1, 2
),
p_int_e AS (
  SELECT user_id, interest AS name, arg_max_null(level, seq) AS level FROM user_interests WHERE level IS NOT NULL GROUP BY 1, 2
),
p_skills AS (
  SELECT user_id, map_from_entries(list({'k': name, 'v': level} ORDER BY name)) AS skills,
         string_agg(name || ' (' || level || ')', ', ' ORDER BY name) AS skills_text
  FROM p_skill_e GROUP BY user_id
),
p_ints AS (
  SELECT user_id, map_from_entries(list({'k': name, 'v': level} ORDER BY name)) AS interests,
         string_agg(name || ' (' || level || ')', ', ' ORDER BY name) AS interests_text
  FROM p_int_e GROUP BY user_id
),
profiles AS (
  SELECT k.user_id, n.first_name, n.last_name, o.organization, o.organization_type, p.projects, s.skills, i.interests,
         s.skills_text, i.interests_text
  FROM keys k LEFT JOIN p_names n USING (user_id) LEFT JOIN p_org o USING (user_id) LEFT JOIN p_proj p USING (user_id)
  LEFT JOIN p_skills s USING (user_id) LEFT JOIN p_ints i USING (user_id)
),
attributes AS (
  SELECT user_id, attribute, position, value FROM (
    SELECT user_id, 'first_name' AS attribute, 1 AS position, first_name AS value FROM profiles
    UNION ALL SELECT user_id, 'last_name', 2, last_name FROM profiles
    UNION ALL SELECT user_id, 'organization', 3, organization FROM profiles
    UNION ALL SELECT user_id, 'organization_type', 4, organization_type FROM profiles
    UNION ALL SELECT user_id, 'projects', 5, array_to_string(projects, ' ') FROM profiles
    UNION ALL SELECT user_id, 'skills', 6, skills_text FROM profiles
    UNION ALL SELECT user_id, 'interests', 7, interests_text FROM profiles
  ) WHERE value IS NOT NULL
)
SELECT user_id, attribute, position::INT AS position, value FROM attributes
