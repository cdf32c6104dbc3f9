-- Employment edges of members, one per employer line.
WITH work_at AS (
  SELECT user_id, upper(organization) AS organization, seq FROM employment
  WHERE organization IS NOT NULL AND user_id IN (SELECT user_id FROM members)
) SELECT user_id, organization, seq FROM work_at
