"""Ranking metrics for external rankers, updated incrementally from streamed scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from reelrank.operators.metrics import (
    METRICS,
    held_out_relevance,
    rank_scores,
    compute_ranking_metrics,
)
from reelrank.operators.splits import mark_training
from reelrank.settings import DEFAULTS, Settings
from reelrank.sources.scratch import stage
from reelrank.stores.change_table import ChangeTable
from reelrank.streaming.batches import each_batch

_KEYS = ["ranker", "user_id"]
_METRIC_COLUMNS = ", ".join(f"{name} double" for name in METRICS)
_RELEVANCE_SCHEMA = "user_id bigint, movie_id bigint, relevance int"
_MEAN_METRICS_SCHEMA = f"ranker string, n_users bigint, {_METRIC_COLUMNS}"
_LISTS_SCHEMA = f"ranker string, user_id bigint, entries array<struct<movie_id: bigint, score: double>>, {_METRIC_COLUMNS}"


class RankerMetrics:
    """Maintains the per-ranker ``metrics`` table, aggregated from the top-k ``lists`` of each ranker and user.

    Movies are ranked by their highest score, so one that drops out of the top k can only re-enter with a new score.
    The top-k list is therefore the only per-user state needed, and means are updated incrementally as lists change.
    """

    def __init__(self, log: DataFrame, folder: str, settings: Settings = DEFAULTS):
        spark = log.sparkSession
        self.folder = folder
        self.top_k = settings.search.top_k
        self._relevance = ChangeTable(
            spark, f"{folder}/relevance", _RELEVANCE_SCHEMA, order=["user_id"]
        )
        if not self._relevance.exists():
            self._relevance.replace(
                held_out_relevance(mark_training(log, settings.split))
            )
        self.table = ChangeTable(
            spark, f"{folder}/metrics", _MEAN_METRICS_SCHEMA, ["ranker"]
        )
        self._lists = ChangeTable(
            spark,
            f"{folder}/lists",
            _LISTS_SCHEMA,
            _KEYS,
            follows=self.table,
            bucket_by="user_id",
        )

    def start(self, scores: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query over the logged scores."""
        return each_batch(scores, f"{self.folder}/progress", self.add, interval)

    def add(self, label: str, scores: DataFrame) -> None:
        """Update the top-k lists affected by these scores, then each ranker's mean metrics."""
        if self.table.has(label):
            return
        affected_keys = stage(scores.select(*_KEYS).distinct())
        existing_df = stage(self._lists.read(only=affected_keys))
        ranked_df = rank_scores(
            scores.unionByName(existing_df.select(*_KEYS, inline("entries"))),
            _KEYS,
            self.top_k,
        )
        entries = ranked_df.groupBy(*_KEYS).agg(
            collect_list(struct("movie_id", "score")).alias("entries")
        )
        relevance = self._relevance.read(
            only=affected_keys.select("user_id").distinct()
        )
        updated_df = stage(
            compute_ranking_metrics(ranked_df, relevance, self.top_k, ["ranker"]).join(
                entries, _KEYS
            )
        )
        self._lists.apply(label, updated_df)

        weighted_df = self.table.read()
        for df, weight in ((updated_df, 1), (existing_df, -1)):
            weighted_df = weighted_df.union(df.select("ranker", lit(weight), *METRICS))
        mean_exprs = (
            (F.sum(col(name) * col("n_users")) / F.sum("n_users")).alias(name)
            for name in METRICS
        )
        self.table.apply(
            label,
            weighted_df.groupBy("ranker").agg(
                F.sum("n_users").alias("n_users"), *mean_exprs
            ),
        )
