"""DuckDB reference SQL for the losses, computed pairwise on raw text vectors."""

from reelrank.queries.batches_sql import NEGATIVE_PAIRS
from reelrank.queries.shared_sql import ZERO_VECTOR, build_statement
from reelrank.settings import LOSSES

# For each row, p is the distance to the positive (rated) movie, d the distance to a negative, and s the rating's sign.
_DISTANCES = f"""
{NEGATIVE_PAIRS},
own_vectors AS (
    SELECT sized.*, sign(rating) AS s, coalesce(user_vectors.vec, {ZERO_VECTOR}) AS own,
        list_distance(own, coalesce(movie_vectors.vec, {ZERO_VECTOR})) ** 2 / 2 AS p
    FROM sized LEFT JOIN user_vectors USING (user_id) LEFT JOIN movie_vectors USING (movie_id)
),
distances AS (
    SELECT row_id, candidate, negative_pairs.movie_id, batch_size, s, p,
        list_distance(own, coalesce(vec, {ZERO_VECTOR})) ** 2 / 2 AS d
    FROM negative_pairs LEFT JOIN movie_vectors USING (movie_id) JOIN own_vectors USING (row_id)
)
"""


def _batch_loss_sql(
    columns: str, margin: float = 1, sigma: float = 1, mining_ratio: int | None = None
) -> str:
    def mining_mask_sql(partition_key: str, hardness: str, base_count: str) -> str:
        is_top_k = f"row_number() OVER (PARTITION BY {partition_key} ORDER BY {hardness} DESC) <= {base_count} * {mining_ratio}"
        return "true" if mining_ratio is None else is_top_k

    def uniformity_sql(vectors_sql: str) -> str:
        return f"""
    SELECT batch_id, ln(sum(exp(-{sigma} * d)) FILTER (kept)) AS term FROM (
        SELECT batch_id, list_distance(a.vec, b.vec) ** 2 / 2 AS d, {mining_mask_sql("batch_id", "-d", "1")} AS kept
        FROM ({vectors_sql}) AS a JOIN ({vectors_sql}) AS b USING (batch_id) WHERE a.place < b.place AND a.id <> b.id
    ) GROUP BY batch_id"""

    return build_statement(f"""
WITH {_DISTANCES},
row_terms AS (
    SELECT row_id,
        avg(greatest(0, {margin} + {sigma} * d)) FILTER (is_far) AS attracting,
        avg(greatest(0, {margin} - {sigma} * d)) FILTER (is_near) AS repelled,
        sum(exp(-{sigma} * s * d)) FILTER (is_hard) AS mass,
        avg(ln(1 + exp({margin} - {sigma} * s * (d - p)))) FILTER (is_hard) AS logistic,
        avg(greatest(0, {margin} - {sigma} * s * (d - p))) FILTER (is_hard) AS hinge
    FROM (
        SELECT *, {mining_mask_sql("row_id", "d", "batch_size")} AS is_far, {mining_mask_sql("row_id", "-d", "batch_size")} AS is_near,
            {mining_mask_sql("row_id", "-s * d", "batch_size")} AS is_hard
        FROM distances
    ) GROUP BY row_id
),
batch_terms AS (
    SELECT batch_id, batch_size, sum(rating * p) AS alignment,
        sum(abs(rating) * coalesce(attracting, 0)) AS contrastive,
        sum(abs(rating) * coalesce(repelled, 0)) AS repelling,
        sum(abs(rating) * ({sigma} * s * p + ln(exp(-{sigma} * s * p) + coalesce(mass, 0)))) AS infonce,
        sum(CASE WHEN rating = 0 THEN 0 ELSE abs(rating) * coalesce({sigma} * s * p + ln(mass), '-inf') END) AS mine,
        sum(abs(rating) * coalesce(logistic, 0)) AS pairwise_logistic,
        sum(abs(rating) * coalesce(hinge, 0)) AS pairwise_hinge
    FROM own_vectors LEFT JOIN row_terms USING (row_id) GROUP BY batch_id, batch_size
),
candidate_vectors AS (
    SELECT batch_id, candidate AS place, movie_id AS id, coalesce(vec, {ZERO_VECTOR}) AS vec
    FROM candidates LEFT JOIN movie_vectors USING (movie_id)
),
user_spread AS ({uniformity_sql("SELECT batch_id, slot AS place, user_id AS id, own AS vec FROM own_vectors")}),
item_spread AS ({uniformity_sql("SELECT * FROM candidate_vectors")}),
all_terms AS (
    SELECT batch_terms.*, coalesce(user_spread.term, '-inf') AS user_term,
        coalesce(item_spread.term, '-inf') AS item_term, (user_term + item_term) / 2 AS uniformity,
        alignment + uniformity AS alignment_uniformity, alignment + contrastive AS alignment_contrastive
    FROM batch_terms LEFT JOIN user_spread USING (batch_id) LEFT JOIN item_spread USING (batch_id)
)
SELECT batch_id, batch_size, {columns} FROM all_terms
""")


HARD_NEGATIVES = build_statement(f"""
WITH {_DISTANCES}
SELECT row_id, (row_number() OVER (PARTITION BY row_id ORDER BY round(term, 9) DESC, candidate))::INT AS rank,
    candidate, movie_id, d AS distance, term
FROM (SELECT *, greatest(0, 1 - s * (d - p)) AS term FROM distances)
QUALIFY rank <= batch_size // 8
""")

LOSS_ALIGNMENT = _batch_loss_sql("alignment AS loss")

LOSS_UNIFORMITY = _batch_loss_sql("user_term, item_term, uniformity AS loss")

LOSS_ALIGNMENT_UNIFORMITY = _batch_loss_sql(
    "alignment, uniformity, alignment_uniformity AS loss"
)

LOSS_CONTRASTIVE = _batch_loss_sql("contrastive AS loss, repelling AS loss_repelling")

LOSS_ALIGNMENT_CONTRASTIVE = _batch_loss_sql(
    "alignment, contrastive, alignment_contrastive AS loss"
)

LOSS_INFONCE = _batch_loss_sql("infonce AS loss")

LOSS_MINE = _batch_loss_sql("mine AS loss")

LOSS_PAIRWISE_LOGISTIC = _batch_loss_sql("pairwise_logistic AS loss")

LOSS_PAIRWISE_HINGE = _batch_loss_sql("pairwise_hinge AS loss")

LOSS_REPORT_MINED = _batch_loss_sql(
    ", ".join(LOSSES), margin=0.5, sigma=2, mining_ratio=1
)
