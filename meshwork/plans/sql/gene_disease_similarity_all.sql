-- For every gene term, the 20 most similar disease terms.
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
squares AS (SELECT term, sum(n * n) AS sq FROM counts GROUP BY term),
scored AS (
  SELECT q.term AS query_term, c.term, sum(q.n * c.n) AS dot
  FROM counts q JOIN counts c ON q.doc_id = c.doc_id
  WHERE starts_with(q.term, 'gene_') AND starts_with(c.term, 'disease_')
  GROUP BY q.term, c.term
),
sims AS (
  SELECT s.query_term, s.term, s.dot / (sqrt(a.sq) * sqrt(b.sq)) AS similarity
  FROM scored s JOIN squares a ON a.term = s.query_term JOIN squares b ON b.term = s.term
),
ranked AS (
  SELECT query_term, (row_number() OVER (PARTITION BY query_term ORDER BY round(similarity, 9) DESC, term))::INT AS rank,
         term, similarity
  FROM sims
)
SELECT query_term, rank, term, similarity FROM ranked WHERE rank <= 20
