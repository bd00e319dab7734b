"""DuckDB reference SQL for the feature queries that do not require an encoder."""

from reelrank.queries.shared_sql import ZERO_VECTOR, build_statement

ENCODE_TEXT = build_statement("SELECT * FROM text_vectors")

ENCODE_TEXT_HASHED = build_statement("""
WITH hashed AS (SELECT *, [('0x' || md5(token)[:8])::BIGINT FOR token IN tokens] AS hashes FROM tokenised),
counted AS (
    SELECT *, [
        coalesce(list_sum([CASE WHEN h < 2147483648 THEN 1 ELSE -1 END FOR h IN hashes IF h % 384 = i]), 0)::DOUBLE
        FOR i IN range(384)
    ] AS total
    FROM hashed
)
SELECT input_text, len(tokens)::INT AS n_tokens, len(tokens)::INT AS n_known,
    [CASE WHEN norm > 0 THEN x / norm ELSE 0 END FOR x IN total] AS vec
FROM (SELECT *, sqrt(list_dot_product(total, total)) AS norm FROM counted)
""")

TEXT_SEQUENCES = build_statement("""
SELECT user_id, [e.movie_id FOR e IN recent] AS movie_ids, [user_text] || [e.movie_text FOR e IN recent] AS texts,
    coalesce(len(history), 0) - len(recent) AS n_dropped
FROM (SELECT *, list_reverse(coalesce(history, []))[:31] AS recent FROM prepared_users)
""")

PAD_SEQUENCES = build_statement(f"""
WITH batched AS (
    SELECT request_id, inputs_embeds, (row_number() OVER (ORDER BY request_id) - 1) // 32 AS batch_id
    FROM accepted WHERE endpoint = 'embed_query'
),
sized AS (
    SELECT *, (max(len(inputs_embeds)) OVER (PARTITION BY batch_id) - len(inputs_embeds))::INT AS n_added FROM batched
),
sides AS (
    SELECT *, unnest(['end', 'start']) AS pad_side, [{ZERO_VECTOR}::FLOAT[] FOR i IN range(n_added)] AS padding
    FROM sized
)
SELECT request_id, pad_side, batch_id, n_added,
    CASE pad_side WHEN 'end' THEN inputs_embeds || padding ELSE padding || inputs_embeds END AS padded,
    [list_bool_or([x <> 0 FOR x IN v])::INT FOR v IN padded] AS attention_mask
FROM sides
""")
