-- The names feed as headered comma-separated lines.
WITH fields AS (
  SELECT seq, CAST(user_id AS VARCHAR) AS a, first_name AS b, last_name AS c FROM members
),
quoted AS (
  SELECT seq,
         CASE WHEN a IS NULL THEN '' WHEN regexp_matches(a, '[,"\r\n]') THEN '"' || replace(a, '"', '""') || '"' ELSE a END AS a,
         CASE WHEN b IS NULL THEN '' WHEN regexp_matches(b, '[,"\r\n]') THEN '"' || replace(b, '"', '""') || '"' ELSE b END AS b,
         CASE WHEN c IS NULL THEN '' WHEN regexp_matches(c, '[,"\r\n]') THEN '"' || replace(c, '"', '""') || '"' ELSE c END AS c
  FROM fields
)
SELECT 0::BIGINT AS position, 'User_id, first name, last name' AS line
UNION ALL
SELECT row_number() OVER (ORDER BY seq)::BIGINT, a || ',' || b || ',' || c FROM quoted
