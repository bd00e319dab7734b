"""Shared CTEs for the DuckDB reference SQL, written for readability rather than scale."""

_RAW_INPUTS = """
log AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND epoch_s IS NOT NULL
),
movie_records AS (SELECT movie_id, title, string_split(genres, '|') AS genres FROM movies),
user_records AS (SELECT * FROM user_profiles)
"""

_DELIVERY = """
decoded_lines AS (
    SELECT *, CASE
        WHEN file_name IN ('users.dat', 'ratings.dat') THEN try(decode(raw_line))
        ELSE array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(raw_line), '..')], '')
    END AS line
    FROM file_lines WHERE NOT regexp_full_match(hex(raw_line), '(20|09|0D)*')
),
split_lines AS (
    SELECT *, string_split(trim(line, ' ' || chr(9) || chr(13)), '::') AS field,
        [CASE WHEN regexp_full_match(x, '-?[0-9]+') THEN try_cast(x AS BIGINT) END FOR x IN field] AS as_long,
        [try_cast(x AS INT) FOR x IN as_long] AS as_int
    FROM decoded_lines
),
checked_lines AS (
    SELECT *, CASE
        WHEN file_name NOT IN ('movies.dat', 'users.dat', 'ratings.dat') THEN 'file'
        WHEN line IS NULL THEN 'encoding'
        WHEN len(field) <> CASE file_name WHEN 'movies.dat' THEN 3 WHEN 'users.dat' THEN 5 ELSE 4 END THEN 'fields'
        WHEN as_long[1] IS NULL THEN 'number'
        WHEN file_name = 'users.dat'
            AND (field[3] <> '' AND as_int[3] IS NULL OR field[4] <> '' AND as_int[4] IS NULL) THEN 'number'
        WHEN file_name = 'ratings.dat' AND (as_long[2] IS NULL OR as_int[3] IS NULL OR as_int[4] IS NULL) THEN 'number'
    END AS reason
    FROM split_lines
),
delivered_movies AS (
    SELECT line_id, as_long[1] AS movie_id, nullif(field[2], '') AS title,
        string_split(nullif(field[3], ''), '|') AS genres
    FROM checked_lines WHERE file_name = 'movies.dat' AND reason IS NULL
),
delivered_users AS (
    SELECT line_id, as_long[1] AS user_id, nullif(field[2], '') AS gender, as_int[3] AS age, as_int[4] AS occupation,
        nullif(field[5], '') AS zipcode
    FROM checked_lines WHERE file_name = 'users.dat' AND reason IS NULL
),
delivered_ratings AS (
    SELECT line_id AS row_id, as_long[1] AS user_id, as_long[2] AS movie_id, as_int[3] AS rating, as_int[4] AS epoch_s
    FROM checked_lines WHERE file_name = 'ratings.dat' AND reason IS NULL
)
"""

_PREPARED = """
titles AS (SELECT movie_id, json_object('title', title, 'genres', genres)::VARCHAR AS movie_text FROM movie_records),
profiles AS (
    SELECT user_id,
        json_object('gender', gender, 'age', age, 'occupation', occupation, 'zipcode', zipcode)::VARCHAR AS user_text
    FROM user_records
),
marked AS (
    SELECT *, make_timestamp(epoch_s::BIGINT * 1000000) AS ts,
        5 * (rank() OVER (PARTITION BY user_id ORDER BY epoch_s) - 1) < 4 * count(*) OVER (PARTITION BY user_id)
            AS is_train
    FROM log
),
holdouts AS (
    SELECT user_id, count(*) AS n_held_out, (rank() OVER (ORDER BY count(*)) - 1) / count(*) OVER () AS share_below,
        5 * (rank() OVER (ORDER BY count(*)) - 1) >= 4 * count(*) OVER () AS validates
    FROM marked WHERE NOT is_train GROUP BY user_id
),
flagged AS (
    SELECT marked.*, NOT is_train AND validates AS is_val, NOT is_train AND NOT validates AS is_test,
        true AS is_predict
    FROM marked LEFT JOIN holdouts USING (user_id)
),
windows AS (
    SELECT now.row_id, count(past.row_id) AS history_len,
        coalesce(list({'epoch_s': past.epoch_s, 'rating': past.rating, 'movie_id': past.movie_id}
            ORDER BY past.epoch_s, past.rating, past.movie_id) FILTER (past.row_id IS NOT NULL), []) AS history
    FROM log AS now LEFT JOIN log AS past ON past.user_id = now.user_id
        AND past.epoch_s < now.epoch_s AND past.epoch_s > now.epoch_s::BIGINT - 28 * 86400
    GROUP BY now.row_id
),
recent_windows AS (
    SELECT row_id, history_len, [entry.movie_id FOR entry IN list_reverse(history)[:31]] AS history_ids FROM windows
),
prepared_ratings AS (
    SELECT row_id, user_id, movie_id, rating, ts, is_train, is_val, is_test, is_predict, movie_text, user_text,
        history_len, count(*) OVER (PARTITION BY user_id, is_train) AS target_len
    FROM flagged JOIN windows USING (row_id) LEFT JOIN titles USING (movie_id) LEFT JOIN profiles USING (user_id)
),
prepared_movies AS (
    SELECT movie_id, movie_text, (SELECT bool_or(is_train) FROM marked WHERE movie_id = titles.movie_id) AS is_train,
        true AS is_val, true AS is_test, true AS is_predict
    FROM titles
),
prepared_users AS (
    SELECT * FROM profiles LEFT JOIN (
        SELECT user_id,
            list(entry ORDER BY ts, rating, movie_id) FILTER (is_train) AS history,
            coalesce(list(entry ORDER BY ts, rating, movie_id) FILTER (NOT is_train), []) AS target,
            bool_or(is_train) AS is_train, bool_or(is_val) AS is_val, bool_or(is_test) AS is_test, true AS is_predict
        FROM (
            SELECT *, {'ts': ts, 'rating': rating, 'movie_id': movie_id, 'movie_text': movie_text} AS entry
            FROM flagged LEFT JOIN titles USING (movie_id)
        ) GROUP BY user_id
    ) USING (user_id)
),
user_store AS (SELECT user_id, user_text, history, target FROM prepared_users WHERE is_predict),
relevances AS (
    SELECT user_id, movie_id, greatest(first(rating ORDER BY epoch_s DESC, rating DESC), 0) AS relevance
    FROM marked WHERE NOT is_train GROUP BY ALL
)
"""

_TEXT_VECTORS = r"""
tokenised AS (
    SELECT input_text, regexp_extract_all(lower(input_text), '[\pL\pN]+') AS tokens
    FROM (SELECT movie_text AS input_text FROM titles UNION SELECT user_text FROM profiles)
),
token_lists AS (
    SELECT input_text, list(vec::DOUBLE[]) AS known
    FROM (SELECT input_text, unnest(tokens) AS token FROM tokenised) JOIN token_vectors USING (token) GROUP BY ALL
),
token_sums AS (
    SELECT input_text, len(tokens)::INT AS n_tokens, coalesce(len(known), 0)::INT AS n_known,
        [coalesce(list_sum([v[i] FOR v IN known]), 0) FOR i IN range(1, 49)] AS total
    FROM tokenised LEFT JOIN token_lists USING (input_text)
),
text_vectors AS (
    SELECT input_text, n_tokens, n_known, [CASE WHEN norm > 0 THEN x / norm ELSE 0 END FOR x IN total] AS vec
    FROM (SELECT *, sqrt(list_dot_product(total, total)) AS norm FROM token_sums)
),
movie_vectors AS (SELECT movie_id, movie_text, vec FROM titles JOIN text_vectors ON input_text = movie_text),
user_vectors AS (SELECT user_id, vec FROM profiles JOIN text_vectors ON input_text = user_text)
"""

_BATCHES = """
pool AS (SELECT movie_id FROM prepared_movies WHERE is_train),
batches AS (
    SELECT p // 32 AS batch_id, (p % 32)::INT AS slot, row_id, user_id, movie_id, rating, neg_movie_id
    FROM (SELECT *, row_number() OVER (ORDER BY md5(row_id::VARCHAR)) - 1 AS p FROM marked WHERE is_train)
    JOIN (SELECT movie_id AS neg_movie_id, row_number() OVER (ORDER BY md5(movie_id::VARCHAR)) - 1 AS q FROM pool)
        ON q = p % (SELECT count(*) FROM pool)
)
"""


def _is_valid_vector_sql(vector: str) -> str:
    return f"coalesce(len({vector}) = 48 AND len([x FOR x IN {vector} IF isfinite(x)]) = 48, false)"


_REQUESTS = f"""
checked_requests AS (
    SELECT * REPLACE (
        coalesce(top_k, 20) AS top_k, coalesce(user_text, '') AS user_text, coalesce(movie_text, '') AS movie_text
    ), list_filter([
        CASE WHEN NOT regexp_full_match(
            coalesce(endpoint, ''),
            'item_id|user_id|embed_query|search_items|recommend_with_(query|item|item_id|user|user_id)'
        ) THEN 'endpoint' END,
        CASE WHEN len([
            1 FOR e IN list_concat(history, target)
            IF e.ts IS NULL OR e.rating IS NULL OR e.movie_id IS NULL OR e.movie_text IS NULL
        ]) > 0 THEN 'activity' END,
        CASE WHEN (inputs_embeds IS NOT NULL OR endpoint IN ('embed_query', 'recommend_with_query')) AND NOT coalesce(
            len(inputs_embeds) BETWEEN 1 AND 32 AND list_bool_and([{_is_valid_vector_sql("v")} FOR v IN inputs_embeds]), false
        ) THEN 'inputs_embeds' END,
        CASE WHEN (embedding IS NOT NULL OR endpoint = 'search_items') AND NOT {_is_valid_vector_sql("embedding")}
            THEN 'embedding' END,
        CASE WHEN list_count(exclude_item_ids) < len(exclude_item_ids) THEN 'exclusions' END,
        CASE WHEN top_k < 1 THEN 'top_k' END
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM (SELECT DISTINCT ON (request_id) * FROM requests)
),
accepted AS (SELECT * FROM checked_requests WHERE len(reasons) = 0)
"""

ZERO_VECTOR = "list_resize([]::DOUBLE[], 48, 0)"


def build_statement(query: str, inputs: str = _RAW_INPUTS) -> str:
    """Prepend the shared CTEs to ``query``. ``inputs`` defines the source CTEs for the rating log, movies and users."""
    ctes = ",".join([_DELIVERY, inputs, _PREPARED, _TEXT_VECTORS, _BATCHES, _REQUESTS])
    return f"WITH {ctes} SELECT * FROM ({query})"
