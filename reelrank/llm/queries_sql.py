"""Brute-force DuckDB reference implementations of the corpus queries."""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.9 END
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT links.vec_id, reached.other FROM links JOIN reached ON links.other = reached.vec_id
    WHERE reached.other < links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reached GROUP BY vec_id
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM worded WHERE doc_id IS NULL AND len(words) > 0
), windows AS (
    SELECT doc_id, item_id, size, unnest(range(len(words) - size + 1)) AS place,
           unnest([array_to_string(words[i + 1 : i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS wording
    FROM worded JOIN sizes ON doc_id IS NOT NULL OR size = least(len(words), 13)
), hit_words AS (
    SELECT d.doc_id, b.item_id, unnest(range(d.place, d.place + d.size)) AS place
    FROM windows d JOIN windows b USING (wording) WHERE d.doc_id IS NOT NULL AND b.doc_id IS NULL
), counted AS (
    SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
           coalesce(list_sort(list_distinct(list(hit_words.item_id))), []) AS item_ids
    FROM worded LEFT JOIN hit_words USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY doc_id
)
SELECT doc_id, n_words, n_hit, len(item_ids) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM counted
"""

REPEATED_PASSAGES = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(range(len(words))) AS place, len(words) AS n_words, unnest(words) AS word FROM worded
), windows AS (
    SELECT *, CASE WHEN place + 50 <= n_words THEN md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) END AS wording
    FROM words
), judged AS (
    SELECT *, wording IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY wording) AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
