"""Queries that evaluate external rankers, checkpoints and pooling modes against held-out ratings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from reelrank.operators import metrics
from reelrank.operators.audience import Audience
from reelrank.operators.encoder import SequenceEncoder
from reelrank.operators.splits import mark_training, validation_groups
from reelrank.operators.text_models import TokenVectors
from reelrank.plans.evaluate import compare_encoders, evaluate
from reelrank.queries.inputs import (
    read_checkpoints,
    load_serving_checkpoint,
    build_text_catalogue,
)
from reelrank.session import run_concurrently
from reelrank.settings import DEFAULTS, POOLING_MODES
from reelrank.sources.scratch import create_scratch_dir, stage
from reelrank.sources.tables import (
    read_dataset,
    read_rating_log,
    read_table,
    create_local_df,
)
from reelrank.stores.checkpoints import list_checkpoint_ids, load_checkpoint

_TOP_K = DEFAULTS.search.top_k
_MAX_CONCURRENT_CHECKPOINTS = 8


def _load_ranker_lists(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.rank_scores(
        read_table(spark, folder, "logged_scores"), ["ranker", "user_id"], _TOP_K
    )


def _stage_lists_and_relevance(spark: SparkSession, folder: str) -> list[DataFrame]:
    return run_concurrently(
        spark,
        lambda: stage(_load_ranker_lists(spark, folder)),
        lambda: stage(
            metrics.held_out_relevance(mark_training(read_rating_log(spark, folder)))
        ),
    )


def _compute_user_metrics(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    user_metrics = metrics.compute_ranking_metrics(
        *_stage_lists_and_relevance(spark, folder), _TOP_K, ["ranker"]
    )
    return user_metrics.select("ranker", "user_id", *columns)


def _build_encoder_evaluator(
    spark: SparkSession, folder: str
) -> Callable[[dict[str, SequenceEncoder]], DataFrame]:
    text_model = TokenVectors.read(spark, folder)
    audience, catalogue = run_concurrently(
        spark,
        lambda: Audience.of(read_dataset(spark, folder)),
        lambda: build_text_catalogue(spark, folder, text_model),
    )
    users = stage(text_model.with_vector(audience.subset("val"), "user_text"))
    return lambda encoders: compare_encoders(encoders, users, audience, catalogue).drop(
        "subset"
    )


def align_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Join each ranker's top 20 with each user's held-out movies, keeping unmatched rows from both sides."""
    return metrics.align(*_stage_lists_and_relevance(spark, folder), ["ranker"])


def ndcg_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Compute NDCG@k per ranker and user, using the rating as the gain."""
    return _compute_user_metrics(spark, folder, "dcg", "ideal_dcg", "ndcg")


def recall_precision_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Compute recall@k and precision@k per ranker and user."""
    return _compute_user_metrics(
        spark, folder, "n_relevant", "n_hits", "recall", "precision_k"
    )


def map_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Compute average precision per ranker and user, normalised by the number of hits in the top k."""
    return _compute_user_metrics(spark, folder, "n_hits", "avg_precision")


def mrr_hit_rate_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hit rate@k and the reciprocal rank of the first hit per ranker and user."""
    return _compute_user_metrics(spark, folder, "first_hit_rank", "hit_rate", "mrr")


def compare_rankers(spark: SparkSession, folder: str) -> DataFrame:
    """Average the six ranking metrics per external ranker, separately for validation and test users."""
    held_out = stage(
        mark_training(read_rating_log(spark, folder)).filter(~col("is_train"))
    )
    user_metrics = metrics.compute_ranking_metrics(
        _load_ranker_lists(spark, folder),
        metrics.held_out_relevance(held_out),
        _TOP_K,
        ["ranker"],
    )
    subsets = validation_groups(held_out).withColumn(
        "subset", when(col("is_val"), "val").otherwise("test")
    )
    return metrics.mean_metrics(
        user_metrics.join(subsets, "user_id"), "ranker", "subset"
    )


def unreachable_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Count the held-out movies that can never be recommended and compute the resulting upper bound on recall."""
    audience = Audience.of(read_dataset(spark, folder))
    users = audience.evaluated
    return metrics.compute_recall_ceiling(
        audience.ratings_of(users), users, audience.titles, _TOP_K
    )


def evaluate_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild both stores and compute the serving checkpoint's six metrics for validation and test users."""
    inputs = (
        read_dataset(spark, folder),
        TokenVectors.read(spark, folder),
        load_serving_checkpoint(spark, folder),
    )
    return evaluate(*inputs, create_scratch_dir(spark, "evaluation"))


def select_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every stored checkpoint and flag the one with the best validation NDCG. Ties go to the earliest."""
    checkpoints = read_checkpoints(spark, folder)
    ids = list_checkpoint_ids(checkpoints)
    evaluate_encoders = _build_encoder_evaluator(spark, folder)
    results = dict.fromkeys(ids, (0, 0.0))
    for start in range(0, len(ids), _MAX_CONCURRENT_CHECKPOINTS):
        chunk = ids[start : start + _MAX_CONCURRENT_CHECKPOINTS]
        val_metrics = evaluate_encoders(
            {
                str(ckpt_id): load_checkpoint(checkpoints, ckpt_id).encoder
                for ckpt_id in chunk
            }
        )
        results |= {
            int(row.variant): (row.n_users, row.ndcg) for row in val_metrics.collect()
        }
    best_id = max(ids, key=lambda ckpt_id: round(results[ckpt_id][1], 9))
    rows = [(ckpt_id, *results[ckpt_id], ckpt_id == best_id) for ckpt_id in ids]
    return create_local_df(
        spark, rows, "ckpt_id bigint, n_users bigint, val_ndcg double, is_best boolean"
    )


def compare_pooling_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute validation metrics for each pooling mode on raw text vectors, without any training."""
    encoders = {
        mode: SequenceEncoder.pooling_only(DEFAULTS.encoder.width, mode)
        for mode in POOLING_MODES
    }
    return _build_encoder_evaluator(spark, folder)(encoders).withColumnRenamed(
        "variant", "pooling_mode"
    )
