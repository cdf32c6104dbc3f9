-- Kept terms by corpus count, most frequent first.
WITH lines AS (
  SELECT split_part(line, ' ', 1) AS doc_id,
         CASE WHEN strpos(line, ' ') > 0 THEN substr(line, strpos(line, ' ') + 1) END AS body
  FROM abstract_lines
),
occurrences AS (
  SELECT doc_id, unnest(regexp_extract_all(body, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS term FROM lines
),
counts AS (
  SELECT doc_id, term, count(*) AS n FROM occurrences
  WHERE starts_with(term, 'gene_') OR starts_with(term, 'disease_')
  GROUP BY doc_id, term
),
totals AS (SELECT term, sum(n)::BIGINT AS corpus_count FROM counts GROUP BY term)
SELECT row_number() OVER (ORDER BY corpus_count DESC, term)::BIGINT AS position, term, corpus_count FROM totals
