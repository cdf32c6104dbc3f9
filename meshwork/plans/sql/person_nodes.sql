-- Person nodes: distinct member ids with upper-cased names.
SELECT DISTINCT user_id, upper(first_name) AS first_name, upper(last_name) AS last_name FROM members
