-- Two-hop colleagues who are not direct colleagues.
WITH requests AS (
  SELECT DISTINCT request_id, lower(trim(kind, ' ')) AS kind,
         CASE WHEN regexp_full_match(trim(user_ref, ' '), '[0-9]+') THEN TRY_CAST(trim(user_ref, ' ') AS BIGINT) END AS uid,
         interest
  FROM lookups
),
work_at AS (
  SELECT user_id, upper(organization) AS organization, seq FROM employment
  WHERE organization IS NOT NULL AND user_id IN (SELECT user_id FROM members)
),
interested_in AS (
  SELECT user_id, lower(interest) AS interest, arg_max_null(level, seq) AS level FROM user_interests
  WHERE user_id IN (SELECT user_id FROM members) GROUP BY 1, 2
),
working_on AS (
  SELECT DISTINCT user_id, lower(project) AS project FROM user_projects WHERE user_id IN (SELECT user_id FROM members)
),
colleague AS (
  SELECT DISTINCT a.user_id AS user_a, b.user_id AS user_b
  FROM working_on a JOIN working_on b ON a.project = b.project AND a.user_id < b.user_id
  WHERE a.user_id IN (SELECT user_id FROM work_at) OR b.user_id IN (SELECT user_id FROM work_at)
),
both_ways AS (SELECT user_a AS a, user_b AS b FROM colleague UNION ALL SELECT user_b, user_a FROM colleague),
first_names AS (
  SELECT user_id, arg_min_null(first_name, seq) AS first_name, arg_min_null(last_name, seq) AS last_name
  FROM members GROUP BY user_id
),
tseeds AS (SELECT DISTINCT uid AS user_id FROM requests WHERE kind = 'trusted' AND uid IS NOT NULL),
paths AS (
  SELECT DISTINCT s.user_id, e1.b AS via_id, e2.b AS candidate_id
  FROM tseeds s JOIN both_ways e1 ON e1.a = s.user_id JOIN both_ways e2 ON e2.a = e1.b
  WHERE e2.b <> s.user_id
),
indirect AS (
  SELECT DISTINCT p.user_id, p.candidate_id FROM paths p
  WHERE NOT EXISTS (SELECT 1 FROM both_ways e WHERE e.a = p.user_id AND e.b = p.candidate_id)
),
treq AS (
  SELECT DISTINCT uid AS user_id, lower(interest) AS interest FROM requests
  WHERE kind = 'trusted' AND uid IS NOT NULL AND interest IS NOT NULL
),
by_id AS (
  SELECT DISTINCT r.user_id, r.interest, i.candidate_id
  FROM treq r JOIN indirect i ON i.user_id = r.user_id
  WHERE EXISTS (SELECT 1 FROM interested_in x WHERE x.user_id = i.candidate_id AND x.interest = r.interest)
),
by_name AS (
  SELECT DISTINCT b.user_id, upper(s.first_name) AS first_name, upper(s.last_name) AS last_name,
         upper(c.first_name) AS candidate_first_name, upper(c.last_name) AS candidate_last_name, b.interest
  FROM by_id b LEFT JOIN first_names s ON s.user_id = b.user_id LEFT JOIN first_names c ON c.user_id = b.candidate_id
)
SELECT user_id, candidate_id FROM indirect
