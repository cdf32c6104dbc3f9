-- Disease terms ranked by cosine similarity to the gene term (cosine of raw count vectors).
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
  SELECT q.term AS query_term, c.term,
         sum(q.n * c.n) / (sqrt((SELECT sq FROM squares WHERE term = q.term)) * sqrt(min(s.sq))) AS similarity
  FROM counts q JOIN counts c ON q.doc_id = c.doc_id JOIN squares s ON s.term = c.term
  WHERE q.term = 'gene_tavr9_gene' AND starts_with(c.term, 'disease_')
  GROUP BY q.term, c.term
)
SELECT row_number() OVER (ORDER BY round(similarity, 9) DESC, term) AS position, term, similarity
FROM scored
