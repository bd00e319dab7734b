"""Streaming updates to the user and item stores. Both must already be built, even if from an empty log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelrank.operators.encoder import SequenceEncoder
from reelrank.operators.text_models import TextModel
from reelrank.sources.delivery import get_latest_titles
from reelrank.sources.tables import filter_complete_ratings
from reelrank.stores.item_store import ItemStore
from reelrank.stores.user_store import UserStore
from reelrank.streaming.batches import each_batch


def start_ratings_merge(
    ratings: DataFrame,
    store: UserStore,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge streamed ratings. Late data is always merged in event-time order and can shift a user's temporal split."""
    return each_batch(
        filter_complete_ratings(ratings), checkpoint_dir, store.merge, interval
    )


def start_catalogue_upsert(
    lines: DataFrame,
    store: ItemStore,
    text_model: TextModel,
    encoder: SequenceEncoder,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert streamed catalogue lines, keeping the highest ``line_id`` per movie regardless of arrival order."""

    def upsert_batch(label: str, batch_df: DataFrame) -> None:
        store.upsert(
            label, get_latest_titles(batch_df), text_model, encoder, by_line=True
        )

    return each_batch(lines, checkpoint_dir, upsert_batch, interval)
