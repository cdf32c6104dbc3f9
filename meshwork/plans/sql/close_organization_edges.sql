-- Distance edges between known organizations, last stated distance, close within 10 miles.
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
)
SELECT org_a, org_b, miles, closeby FROM distance
