-- Colleague pairs: a shared project and at least one employer.
WITH work_at AS (
  SELECT user_id, upper(organization) AS organization, seq FROM employment
  WHERE organization IS NOT NULL AND user_id IN (SELECT user_id FROM members)
),
working_on AS (
  SELECT DISTINCT user_id, lower(project) AS project FROM user_projects WHERE user_id IN (SELECT user_id FROM members)
),
colleague AS (
  SELECT DISTINCT a.user_id AS user_a, b.user_id AS user_b
  FROM working_on a JOIN working_on b ON a.project = b.project AND a.user_id < b.user_id
  WHERE a.user_id IN (SELECT user_id FROM work_at) OR b.user_id IN (SELECT user_id FROM work_at)
) SELECT user_a, user_b FROM colleague
