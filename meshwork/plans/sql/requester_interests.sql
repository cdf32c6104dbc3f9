-- The seeds' own person nodes and interests.
WITH requests AS (
  SELECT DISTINCT request_id, lower(trim(kind, ' ')) AS kind,
         CASE WHEN regexp_full_match(trim(user_ref, ' '), '[0-9]+') THEN TRY_CAST(trim(user_ref, ' ') AS BIGINT) END AS uid,
         interest
  FROM lookups
),
seeds AS (SELECT DISTINCT uid AS user_id FROM requests WHERE kind = 'collaborators' AND uid IS NOT NULL),
interested_in AS (
  SELECT user_id, lower(interest) AS interest, arg_max_null(level, seq) AS level FROM user_interests
  WHERE user_id IN (SELECT user_id FROM members) GROUP BY 1, 2
)
SELECT p.user_id, p.first_name, p.last_name, i.interest, i.level
FROM (SELECT DISTINCT user_id, upper(first_name) AS first_name, upper(last_name) AS last_name FROM members) p
JOIN seeds s ON s.user_id = p.user_id JOIN interested_in i ON i.user_id = p.user_id
