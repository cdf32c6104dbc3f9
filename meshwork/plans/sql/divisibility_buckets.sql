-- Request ids labelled by their first matching divisibility rule.
SELECT bucket, count(*)::BIGINT AS n FROM (
  SELECT (CASE WHEN request_id % 15 = 0 THEN 15 WHEN request_id % 5 = 0 THEN 5 WHEN request_id % 3 = 0 THEN 3 END)::INT AS bucket
  FROM lookups)
WHERE bucket IS NOT NULL GROUP BY bucket
