"""The user store: user data for evaluation and serving, optimised for lookup by id.

``users`` holds one bounded-size record per user, ``activity`` their ratings and ``titles`` the movie texts. Ratings
are immutable, so a delivery appends new ones and rewrites only the affected users' records. Profiles without ratings
and ratings without a profile are also stored, but are not exposed until the matching data arrives.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from reelrank.operators.audience import (
    ACTIVITY_COLUMNS,
    Audience,
    is_active,
    summarise_users,
)
from reelrank.session import run_concurrently
from reelrank.settings import DEFAULTS, SUBSETS, Settings, require_choice
from reelrank.sources.scratch import stage
from reelrank.sources.storage import write_table
from reelrank.sources.tables import Dataset
from reelrank.stores.change_table import ChangeTable
from reelrank.stores.store import (
    OUTCOME_COLUMNS,
    Store,
    get_delivery_outcome,
    with_outcome,
)

_USERS_SCHEMA = (
    "user_id bigint, user_text string, n_train bigint, n_held_out bigint, last_train_s {epoch_s}, "
    f"recent_ids array<bigint>, {OUTCOME_COLUMNS}"
)
_ACTIVITY_SCHEMA = "user_id bigint, epoch_s {epoch_s}, rating {rating}, movie_id bigint"
_LOG_TYPES = {"epoch_s": "int", "rating": "int"}
TITLES_SCHEMA = "movie_id bigint, movie_text string"


class UserStore(Store):
    """User records and ratings, stored under one folder. Timestamps and ratings keep the source log's data types."""

    @cached_property
    def _log_types(self) -> dict[str, str]:
        return self._description().get("log_types", _LOG_TYPES)

    @property
    def _users(self) -> ChangeTable:
        return ChangeTable(
            self.spark,
            f"{self.folder}/users",
            _USERS_SCHEMA.format(**self._log_types),
            ["user_id"],
        )

    @property
    def _activity(self) -> ChangeTable:
        schema = _ACTIVITY_SCHEMA.format(**self._log_types)
        return ChangeTable(
            self.spark,
            f"{self.folder}/activity",
            schema,
            [],
            ACTIVITY_COLUMNS,
            follows=self._users,
        )

    def build(
        self, dataset: Dataset, settings: Settings = DEFAULTS, subset: str = "predict"
    ) -> UserStore:
        """Build the store, overwriting any existing one. ``subset`` selects the users returned by ``records``."""
        require_choice("subset", subset, SUBSETS)
        self._log_types = dict(dataset.log.select(*_LOG_TYPES).dtypes)
        with self._building(
            subset=subset, settings=settings.to_dict(), log_types=self._log_types
        ):
            run_concurrently(
                self.spark,
                lambda: self._users.replace(
                    summarise_users(dataset.log, dataset.profiles, settings)
                ),
                lambda: self._activity.replace(dataset.log),
                lambda: write_table(dataset.titles, f"{self.folder}/titles"),
            )
        return self

    def audience(self) -> Audience:
        """Return the current state of the store as an ``Audience``."""
        titles = self.spark.read.schema(TITLES_SCHEMA).parquet(f"{self.folder}/titles")
        return Audience(
            self._users.read(), self._activity.read(), titles, self._settings()
        )

    def records(self) -> DataFrame:
        """Return the text, history and target of each user in the subset selected at build time."""
        audience = self.audience()
        return audience.with_lists(audience.subset(self._description()["subset"]))

    def outcomes(self, label: str) -> DataFrame:
        """Return each active user's record and id lists, with their upsert outcome for the given delivery."""
        audience = self.audience()
        return audience.with_id_lists(audience.subset()).withColumn(
            "outcome", get_delivery_outcome(label)
        )

    def merge(
        self, label: str, ratings: DataFrame, profiles: DataFrame | None = None
    ) -> None:
        """Append complete ratings, upsert profiles, and recompute the temporal split for the affected users.

        Merging the same label again is a no-op.
        """
        if self._users.has(label):
            return
        settings, ratings = self._settings(), ratings.select(*ACTIVITY_COLUMNS)
        affected_df = stage(self._touched(ratings, profiles))
        log = self._activity.read(only=affected_df.select("user_id")).unionByName(
            ratings
        )
        users, _ = run_concurrently(
            self.spark,
            lambda: summarise_users(log, affected_df, settings),
            lambda: self._activity.apply(label, ratings),
        )
        self._users.apply(label, with_outcome(users, label, col("was_stored")))

    def _touched(self, ratings: DataFrame, profiles: DataFrame | None) -> DataFrame:
        """Return users with new ratings or changed text, with their latest text and whether they were active before."""
        incoming_df = (
            ratings.select("user_id").distinct().withColumn("is_rated", lit(True))
        )
        if profiles is None:
            incoming_df = incoming_df.withColumn("new_text", lit(None).cast("string"))
        else:
            incoming_df = incoming_df.join(
                profiles.withColumnRenamed("user_text", "new_text"), "user_id", "full"
            )
        joined_df = incoming_df.join(
            self._users.read(only=incoming_df.select("user_id")), "user_id", "left"
        )
        return joined_df.filter(
            col("is_rated") | ~col("new_text").eqNullSafe(col("user_text"))
        ).select(
            "user_id",
            coalesce("new_text", "user_text").alias("user_text"),
            is_active().alias("was_stored"),
        )

    def _settings(self) -> Settings:
        return DEFAULTS.updated(**self._description()["settings"])
