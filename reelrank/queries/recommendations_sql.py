"""DuckDB reference SQL for the untrained baseline, using brute-force scoring of every movie."""

from reelrank.queries.shared_sql import build_statement

RECOMMEND_POOLED = build_statement("""
WITH seen AS (SELECT user_id, [e.movie_id FOR e IN list_reverse(history)] AS movie_ids FROM user_store),
sequences AS (
    SELECT user_id, list(vec) AS entries FROM (
        SELECT user_id, vec FROM user_vectors
        UNION ALL
        SELECT user_id, vec FROM (SELECT user_id, unnest(movie_ids[:31]) AS movie_id FROM seen)
        JOIN movie_vectors USING (movie_id)
    ) GROUP BY user_id
),
tastes AS (
    SELECT user_id, movie_ids, [list_sum([v[i] FOR v IN entries]) FOR i IN range(1, 49)] AS taste,
        sqrt(list_dot_product(taste, taste)) AS norm
    FROM seen JOIN sequences USING (user_id)
),
scored AS (
    SELECT user_id, movie_id, CASE WHEN norm > 0 THEN list_dot_product(taste, vec) / norm ELSE 0 END AS score
    FROM tastes JOIN movie_vectors ON NOT list_contains(movie_ids, movie_id)
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id))::INT AS rank,
    movie_id, score
FROM scored QUALIFY rank <= 20
""")
