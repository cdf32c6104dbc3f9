-- Project nodes: distinct lower-cased projects.
SELECT DISTINCT lower(project) AS project FROM user_projects
