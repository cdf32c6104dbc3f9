-- Term frequencies numbered by document, then frequency descending, then term.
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
stats AS (
  SELECT term, sum(n) AS corpus_count, count(*) AS doc_freq,
         ln((SELECT count(DISTINCT doc_id) FROM counts)::DOUBLE / count(*)) AS idf
  FROM counts GROUP BY term
),
tf AS (SELECT c.doc_id, c.term, c.n / s.corpus_count AS tf FROM counts c JOIN stats s USING (term))
SELECT row_number() OVER (ORDER BY doc_id, tf DESC, term)::BIGINT AS position, doc_id, term, tf FROM tf
