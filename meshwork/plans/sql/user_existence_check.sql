-- Per request, the parsed id and whether it names a profile.
WITH requests AS (
  SELECT DISTINCT request_id, lower(trim(kind, ' ')) AS kind,
         CASE WHEN regexp_full_match(trim(user_ref, ' '), '[0-9]+') THEN TRY_CAST(trim(user_ref, ' ') AS BIGINT) END AS uid,
         interest
  FROM lookups
),
keys AS (
  SELECT user_id FROM members UNION SELECT user_id FROM employment UNION SELECT user_id FROM user_projects
  UNION SELECT user_id FROM user_skills UNION SELECT user_id FROM user_interests
)
SELECT request_id, uid AS user_id, coalesce(uid IN (SELECT user_id FROM keys), false) AS found FROM requests
