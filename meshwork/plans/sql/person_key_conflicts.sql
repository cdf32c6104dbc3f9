-- Member ids that need more than one person node.
SELECT user_id, count(*)::BIGINT AS n
FROM (SELECT DISTINCT user_id, upper(first_name) AS f, upper(last_name) AS l FROM members)
GROUP BY user_id HAVING count(*) > 1
