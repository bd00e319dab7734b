"""Queries for shuffling, negative sampling, training examples and batching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelrank.operators import batching, losses
from reelrank.operators.features import TextVectors, with_example_diagnostics
from reelrank.operators.text_models import TokenVectors
from reelrank.session import run_concurrently, wave_count, split_into_waves
from reelrank.sources.scratch import create_scratch_dir, stage, stage_waves
from reelrank.sources.storage import write_table
from reelrank.sources.tables import read_dataset, read_rating_log, read_titles

_SHUFFLE_SEED = 1
# A user's examples share most of their ids. Zstandard can only exploit that if the ids aren't bit-packed first.
_COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}
# Shuffling separates a user's examples, so their overlapping histories no longer compress together.
_HISTORY_GROWTH_FACTOR = 4


def _load_examples_and_pool(
    spark: SparkSession,
    folder: str,
    with_history: bool,
    options: dict[str, str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    build_examples = (
        batching.build_point_in_time_examples
        if with_history
        else batching.filter_ratings_by_subset
    )
    ratings = stage_waves(
        split_into_waves(
            build_examples(read_rating_log(spark, folder)).drop("epoch_s"), "user_id"
        ),
        options=options,
    )
    return ratings, stage_waves(
        [batching.build_negative_pool(read_titles(spark, folder), ratings)]
    )


def load_batched_ratings(
    spark: SparkSession, folder: str, with_history: bool = False
) -> DataFrame:
    """Load the training ratings with default batch assignments, optionally with point-in-time histories."""
    return batching.assign_batches(
        *_load_examples_and_pool(spark, folder, with_history)
    )


def load_batched_waves(
    spark: SparkSession, folder: str, with_history: bool = False
) -> list[DataFrame]:
    """Load the same rows as ``load_batched_ratings``, in chunks of complete batches ready for collation."""
    ratings, pool = _load_examples_and_pool(
        spark, folder, with_history, _COMPACT_WRITE_OPTIONS
    )
    return batching.assign_batches_in_chunks(
        ratings,
        pool,
        wave_count(ratings, _HISTORY_GROWTH_FACTOR if with_history else 1),
    )


def shuffle_shard(
    spark: SparkSession,
    folder: str,
    n_epochs: int = 3,
    n_shards: int = 8,
    seed: int = _SHUFFLE_SEED,
) -> DataFrame:
    """Reshuffle the training ratings for each epoch and split them into disjoint shards."""
    ratings = stage(
        batching.filter_ratings_by_subset(read_rating_log(spark, folder)).select(
            "row_id", "user_id"
        )
    )
    return batching.shuffle_and_shard(ratings, n_epochs, n_shards, seed).select(
        "epoch", "row_id", "user_id", "shard", "pos"
    )


def negative_sample(
    spark: SparkSession, folder: str, subset: str = "train", seed: int = _SHUFFLE_SEED
) -> DataFrame:
    """Pair each rating in a subset with one negative movie, sampled uniformly from that subset's catalogue."""
    ratings = stage(
        batching.filter_ratings_by_subset(
            read_rating_log(spark, folder), subset
        ).select("row_id", "user_id", "movie_id")
    )
    pool = batching.build_negative_pool(read_titles(spark, folder), ratings, subset)
    batched_ratings = batching.assign_batches(ratings, pool, seed=seed)
    return batched_ratings.select("row_id", "user_id", "movie_id", "neg_movie_id")


def training_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training ratings in deterministically shuffled batches, with one sampled negative per rating."""
    batched_ratings = load_batched_ratings(spark, folder)
    return batched_ratings.select(
        "batch_id", "slot", "row_id", "user_id", "movie_id", "rating", "neg_movie_id"
    )


def training_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Write the nested training examples and their text vectors, then read them back and add diagnostics."""
    dataset = read_dataset(spark, folder)
    text_model = TokenVectors.read(spark, folder)
    scratch_dir = create_scratch_dir(spark, "examples")
    nested, users, movies = run_concurrently(
        spark,
        lambda: write_table(
            batching.nest_examples(load_batched_ratings(spark, folder, True)),
            f"{scratch_dir}/examples",
        ),
        lambda: write_table(
            text_model.with_vector(dataset.profiles, "user_text"),
            f"{scratch_dir}/profiles",
        ),
        lambda: write_table(
            text_model.with_vector(dataset.titles, "movie_text"),
            f"{scratch_dir}/movies",
        ),
    )
    negative = col("negative.movie_id").alias("neg_movie_id")
    examples = nested.select(
        "row_id",
        "batch_id",
        "slot",
        "user.user_id",
        "item.movie_id",
        negative,
        "rating",
        "user.history_ids",
    )
    return with_example_diagnostics(
        examples, TextVectors(users, movies, text_model.width, text_model)
    )


def collate_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Collate each batch into one record, with padded and masked histories."""
    dataset = read_dataset(spark, folder)
    batches = stage(
        batching.collate(
            load_batched_ratings(spark, folder, with_history=True).drop("row_id")
        )
    )
    return batching.pad_histories(batches, dataset.profiles, dataset.titles).select(
        "batch_id",
        "batch_size",
        "ratings",
        "user_ids",
        "movie_ids",
        "neg_movie_ids",
        "history_ids",
        "present",
    )


def in_batch_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Return each training row's valid negatives among the rated and sampled movies in its batch."""
    return losses.in_batch_negatives(
        batching.collate(load_batched_ratings(spark, folder))
    )
