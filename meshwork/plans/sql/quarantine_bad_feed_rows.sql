-- Feed lines that fail a check, with the reason.
SELECT DISTINCT feed, seq, reason FROM (
  SELECT 'employment' AS feed, seq, 'unknown_user' AS reason FROM employment WHERE user_id NOT IN (SELECT user_id FROM members)
  UNION ALL SELECT 'user_projects', seq, 'unknown_user' FROM user_projects WHERE user_id NOT IN (SELECT user_id FROM members)
  UNION ALL SELECT 'user_skills', seq, 'unknown_user' FROM user_skills WHERE user_id NOT IN (SELECT user_id FROM members)
  UNION ALL SELECT 'user_interests', seq, 'unknown_user' FROM user_interests WHERE user_id NOT IN (SELECT user_id FROM members)
  UNION ALL SELECT 'user_skills', seq, 'null_level' FROM user_skills WHERE level IS NULL
  UNION ALL SELECT 'user_interests', seq, 'null_level' FROM user_interests WHERE level IS NULL
  UNION ALL SELECT 'user_skills', seq, 'level_out_of_range' FROM user_skills WHERE level < 1 OR level > 10
  UNION ALL SELECT 'user_interests', seq, 'level_out_of_range' FROM user_interests WHERE level < 1 OR level > 10
  UNION ALL SELECT 'employment', seq, 'null_organization' FROM employment WHERE organization IS NULL
  UNION ALL SELECT 'org_distance', seq, 'bad_distance' FROM org_distance
    WHERE miles IS NULL OR NOT regexp_full_match(trim(miles, ' '), '[0-9]+(\.[0-9]+)?')
)
