"""Ranking metrics at k. Gain is linear in the rating, and a movie that isn't recommended always counts as a miss."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    get,
    greatest,
    isnan,
    least,
    lit,
    log2,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from reelrank.operators.history import deduplicate_ratings
from reelrank.session import repartition_by_keys

METRICS = ("ndcg", "recall", "precision_k", "avg_precision", "hit_rate", "mrr")


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def rank_scores(scores: DataFrame, keys: Sequence[str], top_k: int) -> DataFrame:
    """Return the top-k distinct movies per key by maximum ``score``, with ``rank``. Null and NaN scores are dropped."""
    valid_scores = scores.filter(col("score").isNotNull() & ~isnan("score"))
    max_scores = valid_scores.groupBy(*keys, "movie_id").agg(
        F.max("score").alias("score")
    )
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc("score"), "movie_id")
    )
    return max_scores.withColumn("rank", rank).filter(col("rank") <= top_k)


def held_out_relevance(ratings: DataFrame) -> DataFrame:
    """Return the latest held-out rating per user and movie as ``relevance``, clipping negative ratings to 0."""
    latest = deduplicate_ratings(ratings.filter(~col("is_train")), "user_id")
    return latest.select(
        "user_id", "movie_id", greatest("rating", lit(0)).alias("relevance")
    )


def align(
    recommendations: DataFrame, relevance: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Full outer join recommended and held-out movies for users present in both inputs."""
    keys = [*group_cols, "user_id"]
    predictions = recommendations.join(
        relevance.select("user_id").distinct(), "user_id", "left_semi"
    )
    targets = relevance.join(
        recommendations.filter(col("rank") == 1).select(*keys), "user_id"
    )
    return predictions.join(targets, [*keys, "movie_id"], "full").select(
        *keys,
        "movie_id",
        "rank",
        "score",
        col("relevance").isNotNull().alias("is_target"),
        coalesce("relevance", lit(0)).alias("relevance"),
    )


def _compute_ideal_dcg(relevance: DataFrame, top_k: int) -> DataFrame:
    """Compute ``n_relevant`` and ``ideal_dcg`` per user, counting by relevance grade to avoid sorting movies."""
    discounts = lit(
        list(
            accumulate(
                (1 / math.log2(rank + 1) for rank in range(1, top_k + 1)), initial=0.0
            )
        )
    )

    def sum_discounts(rank: Column) -> Column:
        return get(discounts, least(rank, lit(top_k)).cast("int"))

    window = Window.partitionBy("user_id").orderBy(desc("relevance"))
    grades = (
        relevance.groupBy("user_id", "relevance")
        .count()
        .withColumn("last", F.sum("count").over(window))
    )
    gain = col("relevance") * (
        sum_discounts(col("last")) - sum_discounts(col("last") - col("count"))
    )
    n_relevant = when(col("relevance") > 0, col("count")).otherwise(0)
    return grades.groupBy("user_id").agg(
        F.sum(n_relevant).alias("n_relevant"), F.sum(gain).alias("ideal_dcg")
    )


def compute_ranking_metrics(
    recommendations: DataFrame,
    relevance: DataFrame,
    top_k: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the six metrics and their intermediate values for each list whose user has held-out ratings.

    ``recommendations`` must have ``user_id``, ``rank``, ``movie_id`` and the ``group_cols`` that distinguish
    multiple lists for the same user.
    """
    is_hit = col("relevance") > 0
    hits = (
        recommendations.filter(col("rank") <= top_k)
        .join(relevance, ["user_id", "movie_id"], "left")
        .groupBy(*group_cols, "user_id")
        .agg(
            sort_array(collect_list(when(is_hit, struct("rank", "relevance")))).alias(
                "hits"
            )
        )
    )

    def sum_over_hits(term_fn) -> Column:
        return aggregate(
            transform("hits", term_fn), lit(0.0), lambda total, value: total + value
        )

    hit_stats = hits.join(_compute_ideal_dcg(relevance, top_k), "user_id").withColumns(
        {
            "n_hits": size("hits").cast("bigint"),
            "first_hit_rank": get("hits", 0)["rank"],
            "dcg": sum_over_hits(lambda hit: hit["relevance"] / log2(hit["rank"] + 1)),
        }
    )
    n_hits = col("n_hits")
    metrics = {
        "ndcg": _safe_divide(col("dcg"), col("ideal_dcg")),
        "recall": _safe_divide(n_hits, col("n_relevant")),
        "precision_k": n_hits / top_k,
        "avg_precision": _safe_divide(
            sum_over_hits(lambda hit, index: (index + 1) / hit["rank"]), n_hits
        ),
        "hit_rate": (n_hits > 0).cast("double"),
        "mrr": _safe_divide(lit(1), col("first_hit_rank")),
    }
    return (
        hit_stats.withColumns(metrics)
        .withColumn("ndcg", least("ndcg", lit(1.0)))
        .drop("hits")
    )


def mean_metrics(user_metrics: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``n_users`` and each metric's unweighted mean. Nulls (users with no recommendations) count as 0."""
    means = [avg(coalesce(name, lit(0.0))).alias(name) for name in METRICS]
    return user_metrics.groupBy(*group_cols).agg(F.count("*").alias("n_users"), *means)


def compute_recall_ceiling(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, top_k: int
) -> DataFrame:
    """Count unreachable relevant movies and compute the maximum achievable recall per user ``subset``.

    A relevant movie is unreachable if it isn't in the catalogue or is excluded for being in the user's training data.
    """
    is_train = col("is_train")
    relevant_pairs = (
        deduplicate_ratings(
            repartition_by_keys(ratings, "user_id", "movie_id"), "user_id", "is_train"
        )
        .groupBy("user_id", "movie_id")
        .agg(
            bool_or(is_train).alias("is_seen"),
            bool_or(~is_train & (col("rating") > 0)).alias("is_relevant"),
        )
        .filter("is_relevant")
        .join(
            movies.select("movie_id", lit(True).alias("is_known")), "movie_id", "left"
        )
    )
    counts = {
        "n_relevant": F.count("*"),
        "n_unknown": count_if(col("is_known").isNull()),
        "n_seen": count_if(col("is_known") & col("is_seen")),
    }
    user_counts = relevant_pairs.groupBy("user_id").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    max_hits = least(lit(top_k), col("n_relevant") - col("n_unknown") - col("n_seen"))
    return (
        users.join(user_counts, "user_id", "left")
        .fillna(0, list(counts))
        .groupBy("subset")
        .agg(
            F.count("*").alias("n_users"),
            *(F.sum(name).alias(name) for name in counts),
            avg(_safe_divide(max_hits, col("n_relevant"))).alias("max_recall"),
        )
    )
