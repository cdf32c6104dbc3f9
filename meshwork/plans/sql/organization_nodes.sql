-- Organization nodes: distinct upper-cased employers.
WITH orgs AS (SELECT DISTINCT upper(organization) AS organization FROM employment WHERE organization IS NOT NULL) SELECT organization FROM orgs
