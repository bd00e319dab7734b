"""DuckDB reference SQL for the ingestion queries."""

from reelrank.queries.shared_sql import build_statement

READ_MOVIES_FILE = build_statement(
    "SELECT movie_id, title, genres FROM delivered_movies"
)

READ_USERS_FILE = build_statement(
    "SELECT user_id, gender, age, occupation, zipcode FROM delivered_users"
)

READ_RATINGS_FILE = build_statement("""
SELECT user_id, movie_id, rating, epoch_s, make_timestamp(epoch_s::BIGINT * 1000000) AS ts FROM delivered_ratings
""")

REJECTED_LINES = build_statement(
    "SELECT line_id, file_name, reason, raw_line FROM checked_lines WHERE reason IS NOT NULL"
)

MOVIE_TEXTS = build_statement("SELECT * FROM titles")

USER_TEXTS = build_statement("SELECT * FROM profiles")


def _join_report_sql(
    name: str, left: str, right: str, keys: str, one_to_one: bool = False
) -> str:
    def duplicate_key_count_sql(table: str) -> str:
        non_null_keys = (
            f"SELECT * FROM (SELECT {keys} FROM {table}) WHERE COLUMNS(*) IS NOT NULL"
        )
        return f"(SELECT count(*) FROM (SELECT 1 FROM ({non_null_keys}) GROUP BY {keys} HAVING count(*) > 1))"

    return f"""
SELECT '{name}' AS join_name, *, repeated_right = 0 AND (repeated_left = 0 OR NOT {one_to_one}) AS is_valid,
    CASE WHEN is_valid THEN (SELECT count(*) FROM {left} LEFT JOIN {right} USING ({keys})) END AS n_rows,
    CASE WHEN is_valid THEN (SELECT count(*) FROM {left} ANTI JOIN {right} USING ({keys})) END AS n_unmatched
FROM (SELECT {duplicate_key_count_sql(left)} AS repeated_left, {duplicate_key_count_sql(right)} AS repeated_right)
"""


VALIDATED_JOINS = " UNION ALL ".join(
    [
        _join_report_sql("ratings_movies", "ratings", "movies", "movie_id"),
        _join_report_sql("ratings_users", "ratings", "user_profiles", "user_id"),
        _join_report_sql(
            "ratings_movies_strict", "ratings", "movies", "movie_id", one_to_one=True
        ),
        _join_report_sql(
            "scores_ratings", "logged_scores", "ratings", "user_id, movie_id"
        ),
    ]
)
