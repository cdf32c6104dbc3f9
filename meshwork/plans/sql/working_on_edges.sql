-- Distinct member-project edges.
WITH working_on AS (
  SELECT DISTINCT user_id, lower(project) AS project FROM user_projects WHERE user_id IN (SELECT user_id FROM members)
) SELECT user_id, project FROM working_on
