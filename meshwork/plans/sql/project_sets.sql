-- Sorted distinct projects per user.
SELECT user_id, list_sort(list(DISTINCT project)) AS projects, count(DISTINCT project)::INT AS n_projects
FROM user_projects GROUP BY user_id
