-- Last employer line per user.
SELECT user_id, arg_max_null(organization, seq) AS organization,
       arg_max_null(organization_type, seq) AS organization_type, max(seq) AS seq
FROM employment GROUP BY user_id
