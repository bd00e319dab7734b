"""DuckDB reference queries for the contents of the user store."""

from reelrank.queries.shared_sql import build_statement

BUILD_USER_STORE = build_statement("SELECT * FROM user_store")

_MERGED_STORE = build_statement(
    "SELECT * FROM user_store",
    inputs="""
log AS (SELECT * FROM ratings WHERE COLUMNS(*) IS NOT NULL UNION ALL SELECT * FROM delivered_ratings),
movie_records AS (SELECT * FROM movies),
user_records AS (
    SELECT * FROM (SELECT NULL AS line_id, * FROM user_profiles UNION ALL SELECT * FROM delivered_users)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_id DESC NULLS LAST) = 1
)
""",
)

REFRESH_USER_STORE = f"""
SELECT user_id,
    CASE
        WHEN earlier.user_text IS NULL THEN 'inserted'
        WHEN earlier.user_text <> later.user_text
            OR len(earlier.history) + len(earlier.target) < len(later.history) + len(later.target) THEN 'updated'
        ELSE 'unchanged'
    END AS outcome,
    later.user_text,
    [e.movie_id FOR e IN later.history] AS history_ids, [e.movie_id FOR e IN later.target] AS target_ids
FROM ({_MERGED_STORE}) AS later LEFT JOIN ({BUILD_USER_STORE}) AS earlier USING (user_id)
"""
