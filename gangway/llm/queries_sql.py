"""Simple DuckDB reference implementations of the ``queries`` jobs that are expressible in SQL."""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * CAST(x AS DOUBLE))) AS vector
  FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
  SELECT asked.vec_id AS query_id, offered.vec_id,
         CAST(list_dot_product(asked.vector, offered.vector) AS BIGINT) AS score
  FROM vectors asked JOIN vectors offered ON asked.vec_id <> offered.vec_id
  WHERE asked.vec_id % 100 = 0
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 10
"""

# N-gram counts exclude the document being scored. This query assumes that doc_id is unique.
TRIGRAM_BACKOFF_SCORES = r"""
WITH texts AS (
  SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[\pL\pM\pN]+') AS words,
         sum(len(words)) OVER () - len(words) AS other_words
  FROM documents
), ngrams AS (
  SELECT doc_id, other_words, place, n, array_to_string(words[place - n + 1:place], ' ') AS ngram
  FROM (SELECT *, generate_subscripts(words, 1) AS place FROM texts)
  JOIN range(1, 4) orders(n) ON n <= place
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY ngram) - count(*) OVER (PARTITION BY ngram, doc_id) AS seen
  FROM ngrams
), with_context AS (
  SELECT own.*, coalesce(shorter.seen, own.other_words) AS context
  FROM counted own LEFT JOIN counted shorter
    ON shorter.doc_id = own.doc_id AND shorter.place = own.place - 1 AND shorter.n = own.n - 1
), scored_words AS (
  SELECT doc_id, max(n) - coalesce(max(n) FILTER (seen > 0), 0) AS steps_back,
         coalesce(arg_max(seen / context, n) FILTER (seen > 0), 1 / (other_words + 1)) AS share
  FROM with_context GROUP BY doc_id, other_words, place
)
SELECT doc_id, count(share) AS n_words, count(*) FILTER (steps_back > 0) AS n_backed_off,
       coalesce(sum(log10(pow(0.4, steps_back) * share)), 0) AS log10_score,
       pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scored_words USING (doc_id) GROUP BY doc_id
"""
