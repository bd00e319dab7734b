"""DuckDB reference SQL for the ranking metrics of external rankers."""

from reelrank.queries.shared_sql import build_statement

USER_METRICS = """
lists AS (
    SELECT ranker, user_id, movie_id,
        (row_number() OVER (PARTITION BY ranker, user_id ORDER BY max(score) DESC, movie_id))::INT AS rank,
        max(score) AS score
    FROM logged_scores WHERE NOT isnan(score) AND user_id IN (SELECT user_id FROM relevances)
    GROUP BY ranker, user_id, movie_id QUALIFY rank <= 20
),
aligned AS (
    SELECT ranker, user_id, movie_id, rank, score, relevance IS NOT NULL AS is_target,
        coalesce(relevance, 0) AS relevance
    FROM lists
    FULL JOIN (SELECT * FROM (SELECT DISTINCT ranker, user_id FROM lists) JOIN relevances USING (user_id))
        USING (ranker, user_id, movie_id)
),
judged AS (
    SELECT *, rank IS NOT NULL AND relevance > 0 AS is_hit,
        row_number() OVER (PARTITION BY ranker, user_id ORDER BY relevance DESC) AS ideal_rank,
        sum(is_hit::INT) OVER (PARTITION BY ranker, user_id ORDER BY rank) AS hits_so_far
    FROM aligned
),
user_metrics AS (
    SELECT ranker, user_id,
        sum(relevance / log2(rank + 1)) AS dcg,
        sum(relevance / log2(ideal_rank + 1)) FILTER (ideal_rank <= 20) AS ideal_dcg,
        coalesce(dcg / nullif(ideal_dcg, 0), 0) AS ndcg,
        count(*) FILTER (relevance > 0) AS n_relevant,
        count(*) FILTER (is_hit) AS n_hits,
        coalesce(n_hits / nullif(n_relevant, 0), 0) AS recall,
        n_hits / 20 AS precision_k,
        coalesce(avg(hits_so_far / rank) FILTER (is_hit), 0) AS avg_precision,
        min(rank) FILTER (is_hit) AS first_hit_rank,
        (n_hits > 0)::DOUBLE AS hit_rate,
        coalesce(1 / first_hit_rank, 0) AS mrr
    FROM judged GROUP BY ranker, user_id
)
"""

MEAN_METRICS = """
count(*) AS n_users, avg(ndcg) AS ndcg, avg(recall) AS recall, avg(precision_k) AS precision_k,
avg(avg_precision) AS avg_precision, avg(hit_rate) AS hit_rate, avg(mrr) AS mrr
"""


def _user_metrics_sql(columns: str) -> str:
    return build_statement(
        f"WITH {USER_METRICS} SELECT ranker, user_id, {columns} FROM user_metrics"
    )


ALIGN_PREDICTIONS = build_statement(f"WITH {USER_METRICS} SELECT * FROM aligned")

NDCG_AT_K = _user_metrics_sql("dcg, ideal_dcg, ndcg")

RECALL_PRECISION_AT_K = _user_metrics_sql("n_relevant, n_hits, recall, precision_k")

MAP_AT_K = _user_metrics_sql("n_hits, avg_precision")

MRR_HIT_RATE_AT_K = _user_metrics_sql("first_hit_rank, hit_rate, mrr")

COMPARE_RANKERS = build_statement(f"""
WITH {USER_METRICS}
SELECT ranker, CASE WHEN validates THEN 'val' ELSE 'test' END AS subset, {MEAN_METRICS}
FROM user_metrics JOIN holdouts USING (user_id) GROUP BY ranker, validates
""")

UNREACHABLE_TARGETS = build_statement("""
WITH per_user AS (
    SELECT user_id, CASE WHEN is_val THEN 'val' ELSE 'test' END AS subset,
        count(*) FILTER (relevance > 0) AS relevant,
        count(*) FILTER (relevance > 0 AND movie_text IS NULL) AS missing,
        count(*) FILTER (relevance > 0 AND movie_text IS NOT NULL AND list_contains(history_ids, movie_id)) AS seen
    FROM (SELECT user_id, is_val, [e.movie_id FOR e IN history] AS history_ids FROM prepared_users)
    JOIN relevances USING (user_id) LEFT JOIN titles USING (movie_id)
    GROUP BY user_id, is_val
)
SELECT subset, count(*) AS n_users, sum(relevant)::BIGINT AS n_relevant, sum(missing)::BIGINT AS n_unknown,
    sum(seen)::BIGINT AS n_seen,
    avg(coalesce(least(20, relevant - missing - seen) / nullif(relevant, 0), 0)) AS max_recall
FROM per_user GROUP BY subset
""")
