"""DuckDB reference SQL for the batching queries."""

from reelrank.queries.shared_sql import build_statement

# CTEs that list each batch's candidates and pair each row with its valid negatives.
NEGATIVE_PAIRS = """
sized AS (SELECT *, (count(*) OVER (PARTITION BY batch_id))::INT AS batch_size FROM batches),
candidates AS (
    SELECT batch_id, slot AS candidate, movie_id, user_id FROM sized
    UNION ALL SELECT batch_id, batch_size + slot, neg_movie_id, NULL FROM sized
),
negative_pairs AS (
    SELECT own.row_id, other.candidate, other.movie_id
    FROM sized AS own JOIN candidates AS other USING (batch_id)
    WHERE other.movie_id <> own.movie_id AND other.user_id IS DISTINCT FROM own.user_id
)
"""

SHUFFLE_SHARD = build_statement("""
SELECT epoch, row_id, user_id, (p % 8)::INT AS shard, p // 8 AS pos
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY epoch ORDER BY md5(concat(row_id, ':s1', ':e' || nullif(epoch, 0)))) - 1 AS p
    FROM (SELECT row_id, user_id, unnest([0, 1, 2]) AS epoch FROM marked WHERE is_train)
)
""")

NEGATIVE_SAMPLE = build_statement("""
SELECT row_id, user_id, movie_id, neg_movie_id
FROM (SELECT *, row_number() OVER (ORDER BY md5(row_id || ':s1')) - 1 AS p FROM marked WHERE is_train)
JOIN (SELECT movie_id AS neg_movie_id, row_number() OVER (ORDER BY md5(movie_id || ':s1')) - 1 AS q FROM pool)
    ON q = p % (SELECT count(*) FROM pool)
""")

TRAINING_BATCHES = build_statement("SELECT * FROM batches")

TRAINING_EXAMPLES = build_statement("""
WITH examples AS (SELECT * FROM batches JOIN recent_windows USING (row_id)),
entries AS (
    SELECT row_id, vec FROM examples JOIN user_vectors USING (user_id)
    UNION ALL
    SELECT row_id, vec FROM (SELECT row_id, unnest(history_ids) AS movie_id FROM examples)
    JOIN movie_vectors USING (movie_id)
),
checks AS (
    SELECT row_id, count(*) FILTER (list_dot_product(entries.vec, entries.vec) > 0) AS n_unmasked,
        sum(list_dot_product(entries.vec, rated.vec)) AS pos_dot,
        sum(list_dot_product(entries.vec, sampled.vec)) AS neg_dot
    FROM entries JOIN batches USING (row_id)
    LEFT JOIN movie_vectors AS rated ON rated.movie_id = batches.movie_id
    LEFT JOIN movie_vectors AS sampled ON sampled.movie_id = neg_movie_id
    GROUP BY row_id
)
SELECT row_id, batch_id, slot, user_id, movie_id, neg_movie_id, rating, history_ids,
    coalesce(n_unmasked, 0)::INT AS n_unmasked, coalesce(pos_dot, 0) AS pos_dot, coalesce(neg_dot, 0) AS neg_dot
FROM examples LEFT JOIN checks USING (row_id)
""")

COLLATE_BATCHES = build_statement("""
WITH examples AS (
    SELECT *, max(len(history_ids)) OVER (PARTITION BY batch_id) AS longest,
        user_id IN (SELECT user_id FROM profiles) AS has_profile
    FROM batches JOIN recent_windows USING (row_id)
),
known AS (
    SELECT row_id, list((movie_text IS NOT NULL)::INT ORDER BY place) AS flags
    FROM (SELECT row_id, unnest(history_ids) AS movie_id, generate_subscripts(history_ids, 1) AS place FROM examples)
    LEFT JOIN titles USING (movie_id) GROUP BY row_id
)
SELECT batch_id, count(*)::INT AS batch_size, list(rating ORDER BY slot) AS ratings,
    list(user_id ORDER BY slot) AS user_ids, list(movie_id ORDER BY slot) AS movie_ids,
    list(neg_movie_id ORDER BY slot) AS neg_movie_ids,
    list(list_resize(history_ids, longest, 0) ORDER BY slot) AS history_ids,
    list(list_resize([has_profile::INT] || coalesce(flags, []), longest + 1, 0) ORDER BY slot) AS present
FROM examples LEFT JOIN known USING (row_id) GROUP BY batch_id
""")

IN_BATCH_NEGATIVES = build_statement(f"""
WITH {NEGATIVE_PAIRS}
SELECT batch_id, slot, row_id, count(candidate)::INT AS n_negatives,
    coalesce(list(candidate ORDER BY candidate) FILTER (candidate IS NOT NULL), []) AS negatives
FROM batches LEFT JOIN negative_pairs USING (row_id) GROUP BY batch_id, slot, row_id
""")
