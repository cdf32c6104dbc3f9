-- Chains a -> b -> c over two different edges.
WITH e AS (
  SELECT DISTINCT src_user_id AS s, dst_user_id AS d FROM acquaintances
  WHERE src_user_id IN (SELECT user_id FROM members) AND dst_user_id IN (SELECT user_id FROM members)
)
SELECT DISTINCT e1.s AS a_id, e1.d AS b_id, e2.d AS c_id
FROM e e1 JOIN e e2 ON e1.d = e2.s
WHERE NOT (e1.s = e1.d AND e2.d = e1.d)
