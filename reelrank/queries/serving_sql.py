"""DuckDB reference SQL for request validation, lookups and exclusions."""

from reelrank.queries.shared_sql import build_statement

VALIDATE_REQUESTS = build_statement("""
SELECT request_id, len(reasons) = 0 AS is_valid, reasons, top_k, user_text, movie_text FROM checked_requests
""")

LOOKUP_MOVIES = build_statement("""
SELECT request_id, movie_id, titles.movie_text IS NOT NULL AS is_found, titles.movie_text
FROM accepted LEFT JOIN titles USING (movie_id) WHERE endpoint = 'item_id'
""")

LOOKUP_USERS = build_statement("""
SELECT request_id, user_id, stored.user_text IS NOT NULL AS is_found, stored.user_text, stored.history, stored.target
FROM accepted LEFT JOIN user_store AS stored USING (user_id) WHERE endpoint = 'user_id'
""")

EXCLUSION_SETS = build_statement("""
WITH sources AS (
    SELECT request_id, coalesce(exclude_item_ids, []) AS caller_ids,
        coalesce([e.movie_id FOR e IN CASE endpoint
            WHEN 'recommend_with_user' THEN accepted.history WHEN 'recommend_with_user_id' THEN stored.history END
        ], []) AS history_ids,
        coalesce([e.movie_id FOR e IN CASE endpoint
            WHEN 'recommend_with_user' THEN accepted.target WHEN 'recommend_with_user_id' THEN stored.target END
        ], []) AS target_ids,
        CASE WHEN endpoint LIKE 'recommend_with_item%' THEN [movie_id] ELSE [] END AS seed_ids
    FROM accepted LEFT JOIN user_store AS stored USING (user_id) LEFT JOIN titles USING (movie_id)
    WHERE CASE endpoint
        WHEN 'recommend_with_user_id' THEN stored.user_text IS NOT NULL
        WHEN 'recommend_with_item_id' THEN titles.movie_text IS NOT NULL
        ELSE endpoint NOT IN ('item_id', 'user_id', 'embed_query')
    END
)
SELECT request_id, movie_id, list_contains(caller_ids, movie_id) AS from_caller,
    list_contains(history_ids, movie_id) AS from_history, list_contains(target_ids, movie_id) AS from_target,
    list_contains(seed_ids, movie_id) AS is_seed
FROM (SELECT *, unnest(list_distinct(caller_ids || history_ids || target_ids || seed_ids)) AS movie_id FROM sources)
""")
