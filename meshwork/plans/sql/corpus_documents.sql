-- Documents of the corpus: lines and tokens per document id.
WITH lines AS (
  SELECT split_part(line, ' ', 1) AS doc_id,
         CASE WHEN strpos(line, ' ') > 0 THEN substr(line, strpos(line, ' ') + 1) END AS body
  FROM abstract_lines
)
SELECT doc_id, count(*) AS n_lines,
       coalesce(sum(coalesce(len(regexp_extract_all(body, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')), 0)), 0)::BIGINT AS n_tokens
FROM lines GROUP BY doc_id
