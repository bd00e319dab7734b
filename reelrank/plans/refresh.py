"""Idempotently apply a delivery, given as a table of raw lines, to the stores."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelrank.operators.encoder import SequenceEncoder
from reelrank.operators.text_models import TextModel
from reelrank.session import run_concurrently
from reelrank.sources.delivery import (
    RATINGS,
    compute_fingerprint,
    get_latest_profiles,
    get_latest_titles,
)
from reelrank.sources.scratch import stage
from reelrank.stores.item_store import ItemStore
from reelrank.stores.user_store import UserStore


def refresh_items(
    store: ItemStore,
    delivery: DataFrame,
    text_model: TextModel,
    encoder: SequenceEncoder,
) -> DataFrame:
    """Upsert the delivered movies, and return every stored movie with its ``outcome``.

    Reapplying an older catalogue after a newer one reverts its movies to their older values.
    """
    label = store.label_for(compute_fingerprint(delivery))
    store.upsert(label, get_latest_titles(delivery), text_model, encoder)
    return store.outcomes(label)


def refresh_users(store: UserStore, delivery: DataFrame) -> DataFrame:
    """Merge the delivered profiles and ratings, and return every stored user with their ``outcome``."""
    label, ratings, profiles = run_concurrently(
        store.spark,
        lambda: compute_fingerprint(delivery),
        lambda: stage(
            RATINGS.accepted(RATINGS.own_lines(delivery)).select(*RATINGS.fields)
        ),
        lambda: stage(get_latest_profiles(delivery)),
    )
    store.merge(label, ratings, profiles)
    return store.outcomes(label)
