"""DuckDB SQL reference implementations of some predefined corpus queries, over the same tables."""

# Compare all vector pairs within each label, then find connected components by transitive closure.
VECTOR_GROUPS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
               THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id,
       vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""

# Score each word using leave-one-out n-gram counts over the whole corpus.
TRIGRAM_BACKOFF_SCORES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), runs AS (
    SELECT *, lag(word, 1) OVER in_text AS last, lag(word, 2) OVER in_text AS last_but_one
    FROM places WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), counts AS (
    SELECT doc_id, place,
           count(*) OVER () - 1 AS total,
           count(*) OVER (PARTITION BY word) - 1 AS unigram,
           IF(place > 1, count(*) OVER (PARTITION BY last, word) - 1, 0) AS bigram,
           IF(place > 2, count(*) OVER (PARTITION BY last_but_one, last, word) - 1, 0) AS trigram
    FROM runs
), scores AS (
    SELECT doc_id,
           CASE WHEN trigram > 0 THEN trigram / lag(bigram) OVER in_text
                WHEN bigram > 0 THEN IF(place > 2, 0.4, 1) * bigram / lag(unigram) OVER in_text
                ELSE 0.4 ** (least(place, 3) - 1) * greatest(unigram, 1) / greatest(total, 1)
           END AS score
    FROM counts WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, coalesce(sum(ln(score)), 0) AS log_score,
       exp(-avg(ln(score))) AS perplexity
FROM texts LEFT JOIN scores USING (doc_id) GROUP BY doc_id
"""
