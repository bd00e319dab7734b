"""DuckDB reference queries for the expected output of the streaming jobs once all input is processed."""

from reelrank.queries.evaluation_sql import MEAN_METRICS, USER_METRICS
from reelrank.queries.ingestion_sql import READ_RATINGS_FILE
from reelrank.queries.shared_sql import build_statement

STREAM_INGEST_RATINGS = READ_RATINGS_FILE

STREAM_USER_STORE = build_statement("""
SELECT user_id, [e.movie_id FOR e IN history] AS history_ids, [e.movie_id FOR e IN target] AS target_ids,
    (SELECT max(epoch_s) FROM log WHERE log.user_id = user_store.user_id) AS last_epoch_s
FROM user_store
""")

STREAM_ROLLING_HISTORY = build_statement("""
SELECT row_id, user_id, history_len AS n_window, history_ids FROM log JOIN recent_windows USING (row_id)
""")

STREAM_RANKER_METRICS = build_statement(
    f"WITH {USER_METRICS} SELECT ranker, {MEAN_METRICS} FROM user_metrics GROUP BY ranker"
)
