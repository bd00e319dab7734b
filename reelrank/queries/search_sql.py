"""DuckDB reference SQL for exact top-k search, using brute-force scoring of every movie."""

from reelrank.queries.shared_sql import build_statement

TOPK_SEARCH = build_statement("""
WITH searches AS (
    SELECT request_id, top_k, coalesce(exclude_item_ids, []) AS excluded, embedding::DOUBLE[] AS wanted,
        sqrt(list_dot_product(wanted, wanted)) AS norm
    FROM accepted WHERE endpoint = 'search_items' AND list_count(embedding) = len(embedding)
),
scored AS (
    SELECT request_id, top_k, movie_id, movie_text,
        CASE WHEN norm > 0 THEN list_dot_product(wanted, vec) / norm ELSE 0 END AS score
    FROM searches JOIN movie_vectors ON NOT list_contains(excluded, movie_id)
)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, movie_id))::INT AS rank,
    movie_id, movie_text, score
FROM scored QUALIFY rank <= top_k
""")
