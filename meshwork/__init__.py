"""meshwork: Spark DataFrame jobs for a people network and a tagged text corpus.

Three families of operators, all written with built-in Spark expressions so
that the same code runs on a laptop session or a large cluster:

* profile assembly: keyed merges of feed lines into nested one-row-per-user
  profiles (first wins, last wins, set and map accumulation),
* collaboration-graph analytics: node and edge tables derived from employers,
  projects, interests and distances, and the recommendation and reachability
  queries that run over them,
* corpus term statistics: counts, TF-IDF weights and cosine similarity of
  tagged terms.

Subpackages: ``sources`` (readers and writers), ``functions`` (column
expressions), ``operators`` (DataFrame to DataFrame steps), ``plans`` (whole
jobs over a folder of feed tables) and ``streaming`` (the same jobs kept
current from streams).
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
