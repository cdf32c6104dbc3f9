-- Diseases that share no document with a gene, by the number of terms that share one with both.
WITH lines AS (
  SELECT split_part(line, ' ', 1) AS doc_id,
         CASE WHEN strpos(line, ' ') > 0 THEN substr(line, strpos(line, ' ') + 1) END AS body
  FROM abstract_lines
),
occurrences AS (
  SELECT doc_id, unnest(regexp_extract_all(body, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS term FROM lines
),
stripped AS (
  SELECT DISTINCT doc_id, regexp_replace(lower(term), '[^\p{L}\p{N}]+$', '') AS term FROM occurrences
),
terms AS (SELECT doc_id, term FROM stripped WHERE starts_with(term, 'gene_') OR starts_with(term, 'disease_')),
near AS (SELECT DISTINCT a.term AS a, b.term AS b FROM terms a JOIN terms b ON a.doc_id = b.doc_id AND a.term <> b.term),
tied AS (
  SELECT g.a AS gene, d.b AS disease, count(*) AS n_links FROM near g JOIN near d ON g.b = d.a
  WHERE starts_with(g.a, 'gene_') AND starts_with(d.b, 'disease_')
  GROUP BY 1, 2
),
ranked AS (
  SELECT gene, row_number() OVER (PARTITION BY gene ORDER BY n_links DESC, disease)::INT AS rank, disease, n_links
  FROM tied WHERE NOT EXISTS (SELECT 1 FROM near WHERE near.a = tied.gene AND near.b = tied.disease)
)
SELECT gene, rank, disease, n_links FROM ranked WHERE rank <= 20
