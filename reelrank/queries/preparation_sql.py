"""DuckDB reference SQL for the preparation queries."""

from reelrank.queries.shared_sql import build_statement
from reelrank.settings import SUBSETS

PREPARE_DATASET = build_statement(
    """
SELECT table_name, user_id, movie_id, rating, ts, user_text, movie_text, is_train, is_val, is_test, is_predict,
    history_len, target_len
FROM (
    SELECT 'ratings' AS table_name, * FROM prepared_ratings
    UNION ALL BY NAME SELECT 'movies' AS table_name, * FROM prepared_movies
    UNION ALL BY NAME
    SELECT 'users' AS table_name, *, len(history) AS history_len, len(target) AS target_len FROM prepared_users
)
""",
    inputs="""
log AS (SELECT * FROM delivered_ratings),
movie_records AS (SELECT * FROM delivered_movies),
user_records AS (SELECT * FROM delivered_users)
""",
)

PREPARE_RATINGS = build_statement("SELECT * FROM prepared_ratings")

PREPARE_MOVIES = build_statement("SELECT * FROM prepared_movies")

PREPARE_USERS = build_statement("SELECT * FROM prepared_users")

_VALIDATION_ROWS = "SELECT user_id, movie_id, rating FROM flagged WHERE is_val"

SCAN_SUBSET = f"""
SELECT 'log' AS source_name, * FROM ({build_statement(_VALIDATION_ROWS)})
UNION ALL
SELECT 'delivery', * FROM ({build_statement(_VALIDATION_ROWS, inputs="log AS (SELECT * FROM delivered_ratings)")})
"""

SUBSET_COUNTS = build_statement(" UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{subset}' AS subset, count(*) AS n_rows, (count(*) + 31) // 32 AS n_batches
FROM prepared_{table} WHERE is_{subset}
""" for table in ("ratings", "movies", "users") for subset in SUBSETS))

TEMPORAL_SPLIT = build_statement("""
SELECT row_id, user_id, movie_id, epoch_s, is_train, is_val, is_test, is_predict FROM flagged
""")

TEMPORAL_SPLIT_BY_MOVIE = build_statement("""
WITH sides AS (
    SELECT *, 5 * (rank() OVER (PARTITION BY movie_id ORDER BY epoch_s) - 1)
        < 4 * count(*) OVER (PARTITION BY movie_id) AS is_train
    FROM log
),
audiences AS (
    SELECT movie_id, 5 * (rank() OVER (ORDER BY count(*)) - 1) >= 4 * count(*) OVER () AS validates
    FROM sides WHERE NOT is_train GROUP BY movie_id
)
SELECT row_id, movie_id, epoch_s, is_train, NOT is_train AND validates AS is_val,
    NOT is_train AND NOT validates AS is_test
FROM sides LEFT JOIN audiences USING (movie_id)
""")

VALIDATION_USERS = build_statement(
    "SELECT user_id, n_held_out, share_below, validates AS is_val FROM holdouts"
)

ROLLING_HISTORY = build_statement("""
SELECT row_id, user_id, epoch_s, history, history_len FROM log JOIN windows USING (row_id)
""")

SPLIT_TARGETS = build_statement("""
SELECT user_id, is_train, list({'rating': rating, 'movie_id': movie_id} ORDER BY epoch_s, rating, movie_id) AS target,
    count(*) AS target_len
FROM marked GROUP BY user_id, is_train
""")

USER_ACTIVITY = build_statement("""
SELECT user_id, CASE WHEN is_train THEN 'history' ELSE 'target' END AS activity, movie_id,
    first(rating ORDER BY epoch_s DESC, rating DESC) AS rating, count(*) AS n_entries
FROM marked SEMI JOIN profiles USING (user_id) GROUP BY user_id, is_train, movie_id
""")
