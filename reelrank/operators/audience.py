"""Per-user summary records, with ratings kept separately as one row each.

Record size is bounded regardless of user activity. History and target are the ratings up to and after the user's
``last_train_s``, and are collected into arrays only on request.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, struct, when

from reelrank.functions.vectors import collect_in_order
from reelrank.operators.history import (
    TIMELINE_ORDER,
    activity_entry,
    collect_history_and_target,
    get_latest_ratings,
)
from reelrank.operators.joins import join_by_id, build_key_filter
from reelrank.operators.skew import HotKeys
from reelrank.operators.splits import mark_training, validation_condition
from reelrank.settings import DEFAULTS, SUBSETS, Settings, require_choice
from reelrank.sources.scratch import stage
from reelrank.sources.tables import Dataset

ACTIVITY_COLUMNS = ("user_id", *TIMELINE_ORDER)


def summarise_users(
    ratings: DataFrame, profiles: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one summary record for each user with a profile or a rating.

    Each record contains ``user_text`` (null without a profile), ``n_train``, ``n_held_out``, ``last_train_s`` and
    ``recent_ids``, the latest training movies up to the encoder's history length, newest first.
    """
    settings.split.require_user_timelines()
    train_ratings = mark_training(ratings, settings.split).filter("is_train")
    user_stats = (
        get_latest_ratings(train_ratings, ["user_id"], settings.encoder.history_len)
        .groupBy("user_id")
        .agg(
            F.max("n_train").alias("n_train"),
            F.max("n_held_out").alias("n_held_out"),
            F.max("epoch_s").alias("last_train_s"),
            collect_in_order("movie_id", "recency").alias("recent_ids"),
        )
    )
    all_users = profiles.join(user_stats, "user_id", "full").fillna(
        0, ["n_train", "n_held_out"]
    )
    return all_users.withColumn("recent_ids", coalesce("recent_ids", array()))


def is_active() -> Column:
    """Return a predicate matching users with a profile and at least one training rating."""
    return col("user_text").isNotNull() & (col("n_train") > 0)


@dataclass(frozen=True)
class Audience:
    """User records from ``summarise_users``, with the underlying ratings and the rated movies' texts."""

    users: DataFrame
    activity: DataFrame
    titles: DataFrame
    settings: Settings = DEFAULTS

    @classmethod
    def of(cls, dataset: Dataset, settings: Settings = DEFAULTS) -> Audience:
        """Build an audience from a dataset for a single job, without publishing a store."""
        users = stage(summarise_users(dataset.log, dataset.profiles, settings))
        return cls(
            users, dataset.log.select(*ACTIVITY_COLUMNS), dataset.titles, settings
        )

    @cached_property
    def _hot(self) -> HotKeys:
        return HotKeys.among(self.users, "user_id", col("n_train") + col("n_held_out"))

    @cached_property
    def evaluated(self) -> DataFrame:
        """Active users with held-out ratings, labelled with their ``subset`` (val or test)."""
        subset = when(
            validation_condition(self.users, self.settings.split), "val"
        ).otherwise("test")
        return self.users.filter(is_active() & (col("n_held_out") > 0)).withColumn(
            "subset", subset
        )

    def subset(self, name: str = "predict") -> DataFrame:
        """Return the user records in a subset. Both train and predict include every active user."""
        require_choice("subset", name, SUBSETS)
        if name in ("train", "predict"):
            return self.users.filter(is_active())
        return self.evaluated.filter(col("subset") == name)

    def only(self, user_ids: DataFrame) -> Audience:
        """Filter to the given distinct user ids, so lookups read only the data they need from a large store."""
        key_filter = build_key_filter(user_ids)
        return replace(
            self, users=key_filter(self.users), activity=key_filter(self.activity)
        )

    def ratings_of(self, users: DataFrame) -> DataFrame:
        """Return the ratings for the given user records, with an ``is_train`` flag."""
        ratings = self._hot.join(self.activity, users.select("user_id", "last_train_s"))
        return ratings.select(
            *ACTIVITY_COLUMNS, (col("epoch_s") <= col("last_train_s")).alias("is_train")
        )

    def with_lists(self, users: DataFrame) -> DataFrame:
        """Return ``user_id``, ``user_text``, and the full ``history`` and ``target`` for the given active users."""
        lists = collect_history_and_target(
            join_by_id(self.ratings_of(users), self.titles, "movie_id", "left"),
            activity_entry(),
        )
        return users.select("user_id", "user_text").join(lists, "user_id")

    def with_id_lists(self, users: DataFrame) -> DataFrame:
        """Add ``history_ids``, ``target_ids`` and ``last_epoch_s`` to the given active user records."""
        lists = collect_history_and_target(
            self.ratings_of(users), struct(*TIMELINE_ORDER), ["epoch_s"]
        )
        id_lists = lists.select(
            "user_id", "history.movie_id", "target.movie_id", "epoch_s"
        )
        return users.join(
            id_lists.toDF("user_id", "history_ids", "target_ids", "last_epoch_s"),
            "user_id",
        )
