"""Live user embeddings, computed from each user's latest streamed ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from reelrank.operators.encoder import SequenceEncoder
from reelrank.operators.features import embed_users, movie_text_vectors
from reelrank.operators.history import TIMELINE_ORDER, get_latest_ratings
from reelrank.operators.text_models import TextModel
from reelrank.sources.tables import filter_complete_ratings
from reelrank.stores.change_table import ChangeTable
from reelrank.streaming.batches import each_batch

_SCHEMA = (
    "user_id bigint, n_ratings bigint, latest array<struct<epoch_s: int, rating: int, movie_id: bigint>>, "
    "embedding array<double>"
)


class LiveEmbeddings:
    """Maintains ``embeddings``. Per-user state is a rating count and the last ``history_len`` ratings, newest first."""

    def __init__(
        self,
        profiles: DataFrame,
        titles: DataFrame,
        text_model: TextModel,
        encoder: SequenceEncoder,
        folder: str,
    ):
        self.profiles = profiles
        self.text_model = text_model
        self.encoder = encoder
        self.folder = folder
        self._movies = movie_text_vectors(titles, text_model)
        self.table = ChangeTable(
            profiles.sparkSession, f"{folder}/embeddings", _SCHEMA, ["user_id"]
        )

    def start(self, ratings: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query over the ratings. No holdout split is applied."""
        return each_batch(
            filter_complete_ratings(ratings),
            f"{self.folder}/progress",
            self.add,
            interval,
        )

    def add(self, label: str, ratings: DataFrame) -> None:
        """Compute and upsert embeddings for the users in this batch who have a profile."""
        history_len = self.encoder.shape.history_len
        counts = ratings.groupBy("user_id").count()
        new_ratings = get_latest_ratings(ratings, ["user_id"], history_len).groupBy(
            "user_id"
        )
        new_ratings = new_ratings.agg(
            collect_list(struct(*TIMELINE_ORDER)).alias("arrived")
        )
        latest = F.slice(
            sort_array(concat("arrived", coalesce("latest", array())), asc=False),
            1,
            history_len,
        )
        users = (
            new_ratings.join(counts, "user_id")
            .join(self.profiles, "user_id")
            .join(
                self.table.read(only=counts.select("user_id")).drop("embedding"),
                "user_id",
                "left",
            )
            .withColumns(
                {
                    "n_ratings": col("count") + coalesce("n_ratings", lit(0)),
                    "latest": latest,
                }
            )
            .select(
                "user_id",
                "user_text",
                "n_ratings",
                "latest",
                col("latest.movie_id").alias("recent_ids"),
            )
        )
        users = self.text_model.with_vector(users, "user_text")
        self.table.apply(
            label, embed_users(users, self._movies, self.encoder, self.text_model)
        )
