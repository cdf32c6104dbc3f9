-- Edges into the well-known members 1, 2 and 3.
SELECT DISTINCT src_user_id, dst_user_id FROM acquaintances
WHERE dst_user_id IN (1, 2, 3)
  AND src_user_id IN (SELECT user_id FROM members) AND dst_user_id IN (SELECT user_id FROM members)
