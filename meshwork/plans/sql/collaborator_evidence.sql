-- Query 1 evidence rows.
WITH requests AS (
  SELECT DISTINCT request_id, lower(trim(kind, ' ')) AS kind,
         CASE WHEN regexp_full_match(trim(user_ref, ' '), '[0-9]+') THEN TRY_CAST(trim(user_ref, ' ') AS BIGINT) END AS uid,
         interest
  FROM lookups
),
seeds AS (SELECT DISTINCT uid AS user_id FROM requests WHERE kind = 'collaborators' AND uid IS NOT NULL),
work_at AS (
  SELECT user_id, upper(organization) AS organization, seq FROM employment
  WHERE organization IS NOT NULL AND user_id IN (SELECT user_id FROM members)
),
orgs AS (SELECT DISTINCT upper(organization) AS organization FROM employment WHERE organization IS NOT NULL),
dist_rows AS (
  SELECT upper(org1) AS a, upper(org2) AS b, miles, seq FROM org_distance
  WHERE upper(org1) IN (SELECT organization FROM orgs) AND upper(org2) IN (SELECT organization FROM orgs)
),
dist_last AS (
  SELECT least(a, b) AS org_a, greatest(a, b) AS org_b, arg_max_null(miles, seq) AS m FROM dist_rows GROUP BY 1, 2
),
distance AS (
  SELECT org_a, org_b, miles, coalesce(miles <= 10, false) AS closeby FROM (
    SELECT org_a, org_b,
           CASE WHEN regexp_full_match(trim(m, ' '), '[0-9]+(\.[0-9]+)?') THEN CAST(trim(m, ' ') AS DOUBLE) END AS miles
    FROM dist_last)
),
close_pairs AS (
  SELECT org_a AS from_org, org_b AS to_org FROM distance WHERE closeby
  UNION SELECT org_b, org_a FROM distance WHERE closeby
),
interested_in AS (
  SELECT user_id, lower(interest) AS interest, arg_max_null(level, seq) AS level FROM user_interests
  WHERE user_id IN (SELECT user_id FROM members) GROUP BY 1, 2
),
seed_orgs AS (SELECT DISTINCT w.user_id, w.organization FROM work_at w JOIN seeds USING (user_id)),
reach AS (
  SELECT user_id, organization FROM seed_orgs
  UNION SELECT s.user_id, c.to_org FROM seed_orgs s JOIN close_pairs c ON c.from_org = s.organization
),
evidence AS (
  SELECT DISTINCT r.user_id, c.user_id AS candidate_id, c.organization, si.interest, si.level, ci.level AS other_level
  FROM reach r
  JOIN work_at c ON c.organization = r.organization
  JOIN interested_in si ON si.user_id = r.user_id
  JOIN interested_in ci ON ci.user_id = c.user_id AND ci.interest = si.interest
  WHERE c.user_id <> r.user_id
),
scores AS (
  SELECT user_id, candidate_id,
         sum(CASE WHEN level IS NULL OR other_level IS NULL THEN 0 ELSE least(level, other_level) END)::BIGINT AS score
  FROM evidence GROUP BY 1, 2
),
ranked AS (
  SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, candidate_id DESC))::INT AS rank,
         candidate_id, score
  FROM scores
)
SELECT user_id, candidate_id, organization, interest, level, other_level FROM evidence
