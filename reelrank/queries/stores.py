"""Queries that build and refresh the user and item stores and export them in a model bundle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from reelrank.operators.encoder import SequenceEncoder
from reelrank.operators.text_models import TextModel, TokenVectors
from reelrank.plans.export import describe_bundle, export_bundle
from reelrank.plans.refresh import refresh_items, refresh_users
from reelrank.queries.inputs import load_serving_checkpoint
from reelrank.settings import SearchSettings
from reelrank.sources.scratch import create_scratch_dir, stage
from reelrank.sources.tables import read_dataset, read_table, read_titles
from reelrank.stores.bundle import ModelBundle
from reelrank.stores.item_store import ItemStore
from reelrank.stores.user_store import UserStore


def create_user_store(spark: SparkSession, input_dir: str) -> UserStore:
    """Build a user store from the input tables in a scratch directory."""
    return UserStore(spark, create_scratch_dir(spark, "user-store")).build(
        read_dataset(spark, input_dir)
    )


def create_item_store(
    spark: SparkSession,
    input_dir: str,
    text_model: TextModel,
    encoder: SequenceEncoder,
    method: str = "cells",
) -> ItemStore:
    """Build an item store from the input tables in a scratch directory."""
    movies = text_model.with_vector(read_titles(spark, input_dir), "movie_text")
    return ItemStore(spark, create_scratch_dir(spark, "item-store")).build(
        movies, encoder, SearchSettings(method=method)
    )


def create_bundle(spark: SparkSession, input_dir: str, verify: bool) -> ModelBundle:
    """Export the serving checkpoint as a model bundle in a scratch directory."""
    inputs = (
        read_dataset(spark, input_dir),
        TokenVectors.read(spark, input_dir),
        load_serving_checkpoint(spark, input_dir),
    )
    return export_bundle(*inputs, create_scratch_dir(spark, "registry"), verify=verify)


def build_user_store(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the user store and return each active user's text, history and target."""
    return create_user_store(spark, input_dir).records()


def build_item_store(spark: SparkSession, input_dir: str) -> DataFrame:
    """Embed and index the catalogue with the serving checkpoint and return the item store's records."""
    store = create_item_store(
        spark,
        input_dir,
        TokenVectors.read(spark, input_dir),
        load_serving_checkpoint(spark, input_dir).encoder,
    )
    return store.records().drop("last_line_id")


def refresh_item_store(spark: SparkSession, input_dir: str) -> DataFrame:
    """Upsert the delivered catalogue into the item store, encoding only new and changed movies."""
    model = (
        TokenVectors.read(spark, input_dir),
        load_serving_checkpoint(spark, input_dir).encoder,
    )
    return refresh_items(
        create_item_store(spark, input_dir, *model),
        read_table(spark, input_dir, "file_lines"),
        *model,
    )


def _snapshot_indexed_movies(store: ItemStore, stage_name: str) -> DataFrame:
    """Materialize each movie's current embedding and index entry, labelled with ``stage_name``."""
    index = store.index()
    snapshot_df = (
        store.records()
        .join(index.members, "movie_id")
        .select(
            lit(stage_name).alias("stage"),
            "movie_id",
            "embedding",
            lit(index.cells.centres.shape[1]).alias("n_cells"),
            "cell",
            index.cells.decode(array("cell")).alias("centroid"),
            "codes",
            index.quantiser.decode("codes").alias("decoded"),
        )
    )
    return stage(snapshot_df)


def optimize_item_store(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the item index's cells and codes after the initial build, after an upsert and after retraining."""
    model = (
        TokenVectors.read(spark, input_dir),
        load_serving_checkpoint(spark, input_dir).encoder,
    )
    store = create_item_store(spark, input_dir, *model, "codes")
    initial_df = _snapshot_indexed_movies(store, "built")
    refresh_items(store, read_table(spark, input_dir, "file_lines"), *model)
    return initial_df.union(_snapshot_indexed_movies(store, "upserted")).union(
        _snapshot_indexed_movies(store.retrain(), "retrained")
    )


def refresh_user_store(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge delivered profiles and ratings into the user store, recomputing splits only for affected users."""
    users = refresh_users(
        create_user_store(spark, input_dir), read_table(spark, input_dir, "file_lines")
    )
    return users.select("user_id", "outcome", "user_text", "history_ids", "target_ids")


def export_model_bundle(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate and export the serving checkpoint, then reload the bundle and return its summary."""
    return describe_bundle(create_bundle(spark, input_dir, verify=True))
