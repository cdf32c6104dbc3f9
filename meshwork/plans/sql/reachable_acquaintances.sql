-- Least hops of a directed chain to each well-known member.
WITH RECURSIVE e AS (
  SELECT DISTINCT src_user_id AS s, dst_user_id AS d FROM acquaintances
  WHERE src_user_id IN (SELECT user_id FROM members) AND dst_user_id IN (SELECT user_id FROM members)
),
walk(src, target, hops) AS (
  SELECT s, d, 1 FROM e WHERE d IN (1, 2, 3)
  UNION
  SELECT e.s, w.target, w.hops + 1 FROM walk w JOIN e ON e.d = w.src WHERE w.hops < 200
)
SELECT src AS src_user_id, target AS target_id, min(hops)::INT AS hops FROM walk WHERE src <> target GROUP BY 1, 2
