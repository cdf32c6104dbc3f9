-- Members sharing an employer with a seed.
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
seed_orgs AS (SELECT DISTINCT w.user_id, w.organization FROM work_at w JOIN seeds USING (user_id))
SELECT DISTINCT s.user_id, c.user_id AS candidate_id, c.organization
FROM seed_orgs s JOIN work_at c ON c.organization = s.organization
WHERE c.user_id <> s.user_id
