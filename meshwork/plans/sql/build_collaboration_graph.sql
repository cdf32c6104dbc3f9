-- Row count of every graph element table.
WITH orgs AS (SELECT DISTINCT upper(organization) AS organization FROM employment WHERE organization IS NOT NULL),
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
work_at AS (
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
),
interested_in AS (
  SELECT user_id, lower(interest) AS interest, arg_max_null(level, seq) AS level FROM user_interests
  WHERE user_id IN (SELECT user_id FROM members) GROUP BY 1, 2
)
SELECT 'person' AS element, (SELECT count(*) FROM (SELECT DISTINCT user_id, upper(first_name), upper(last_name) FROM members))::BIGINT AS n
UNION ALL SELECT 'organization', (SELECT count(*) FROM orgs)
UNION ALL SELECT 'project', (SELECT count(DISTINCT lower(project)) FROM user_projects)
UNION ALL SELECT 'interest', (SELECT count(DISTINCT lower(interest)) FROM user_interests)
UNION ALL SELECT 'distance', (SELECT count(*) FROM distance)
UNION ALL SELECT 'work_at', (SELECT count(*) FROM work_at)
UNION ALL SELECT 'working_on', (SELECT count(*) FROM working_on)
UNION ALL SELECT 'interested_in', (SELECT count(*) FROM interested_in)
UNION ALL SELECT 'colleague', (SELECT count(*) FROM colleague)
