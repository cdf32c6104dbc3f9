-- Norm of the query term times the norm of every disease term.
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
weights AS (
  SELECT c.doc_id, c.term,
         CASE WHEN s.idf > 0 THEN c.n / s.corpus_count * s.idf ELSE c.n / s.corpus_count END AS tfidf
  FROM counts c JOIN stats s USING (term)
),
norms AS (SELECT term, sqrt(sum(tfidf * tfidf)) AS norm FROM weights GROUP BY term)
SELECT q.term AS query_term, c.term, q.norm * c.norm AS denominator
FROM norms q JOIN norms c ON starts_with(c.term, 'disease_')
WHERE q.term = 'gene_tavr9_gene'
