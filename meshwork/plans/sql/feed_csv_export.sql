-- All six loader feeds as headered comma-separated lines, one file per feed.
WITH fields AS (
  SELECT 'members' AS feed, seq, [CAST(user_id AS VARCHAR), first_name, last_name] AS f FROM members
  UNION ALL
  SELECT 'employment', seq, [CAST(user_id AS VARCHAR), organization, organization_type] FROM employment
  UNION ALL
  SELECT 'user_projects', seq, [CAST(user_id AS VARCHAR), project] FROM user_projects
  UNION ALL
  SELECT 'user_skills', seq, [CAST(user_id AS VARCHAR), skill, CAST(level AS VARCHAR)] FROM user_skills
  UNION ALL
  SELECT 'user_interests', seq, [CAST(user_id AS VARCHAR), interest, CAST(level AS VARCHAR)] FROM user_interests
  UNION ALL
  SELECT 'org_distance', seq, [org1, org2, miles] FROM org_distance
),
quoted AS (
  SELECT feed, seq,
         array_to_string(list_transform(f, lambda x: CASE WHEN x IS NULL THEN ''
                                                     WHEN regexp_matches(x, '[,"\r\n]') THEN '"' || replace(x, '"', '""') || '"'
                                                     ELSE x END), ',') AS line
  FROM fields
),
headers(feed, line) AS (
  VALUES ('members', 'User_id, first name, last name'),
         ('employment', 'User_id, organization, organization type'),
         ('user_projects', 'User_id, Project'),
         ('user_skills', 'User_id, Skill, Skill level'),
         ('user_interests', 'User_id, Interest, Interest level'),
         ('org_distance', 'Organization 1, Organization 2, Distance')
)
SELECT feed, 0::BIGINT AS position, line FROM headers
UNION ALL
SELECT feed, row_number() OVER (PARTITION BY feed ORDER BY seq)::BIGINT, line FROM quoted
