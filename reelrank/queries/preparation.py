"""Queries for the temporal split, rating histories and prepared tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, bool_or, col, lit, size, struct, when

from reelrank.operators import splits
from reelrank.operators.history import (
    TIMELINE_ORDER,
    deduplicate_ratings,
    collect_split_targets,
    with_window_history,
)
from reelrank.operators.joins import validated_join
from reelrank.plans import prepare
from reelrank.queries.inputs import read_accepted_requests
from reelrank.session import run_concurrently
from reelrank.settings import DEFAULTS, SplitSettings
from reelrank.sources.delivery import RATINGS, unpack_delivery
from reelrank.sources.scratch import create_scratch_dir, stage
from reelrank.sources.storage import materialize, write_table
from reelrank.sources.tables import (
    read_dataset,
    read_rating_log,
    read_profiles,
    read_table,
    read_titles,
)


def _materialize_table(
    spark: SparkSession, name: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    path = f"{create_scratch_dir(spark, 'prepared')}/{name}"
    return materialize(spark, path, build_fn, options=prepare.LIST_TABLE_OPTIONS).rows


def _with_list_lengths(df: DataFrame) -> DataFrame:
    """Replace any history and target arrays with their lengths, reading one struct field so the rest are pruned."""
    array_columns = [name for name in ("history", "target") if name in df.columns]
    lengths = {
        f"{name}_len": array_size(f"{name}.rating").cast("bigint")
        for name in array_columns
    }
    return df.withColumns(lengths).drop(*array_columns)


def prepare_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare the three source files and return the union of the three output tables."""
    scratch_dir = create_scratch_dir(spark, "dataset")
    tables = prepare.prepare_files(
        spark,
        unpack_delivery(read_table(spark, folder, "file_lines"), scratch_dir),
        scratch_dir,
    )
    tagged_tables = (
        _with_list_lengths(table.rows).withColumn("table_name", lit(name))
        for name, table in tables.items()
    )
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_tables,
    )
    columns = "user_id", "movie_id", "rating", "ts", "user_text", "movie_text"
    return combined.select(
        "table_name", *columns, *splits.FLAGS, "history_len", "target_len"
    )


def prepare_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the prepared ratings and read them back with array columns replaced by their lengths."""
    ratings = prepare.write_ratings(
        read_dataset(spark, folder), f"{create_scratch_dir(spark, 'prepared')}/ratings"
    ).rows
    return _with_list_lengths(ratings).drop("epoch_s", "user_bucket")


def lookup_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the prepared ratings and look up the requested users' rows, scanning only their buckets."""
    path = f"{create_scratch_dir(spark, 'prepared')}/ratings"
    prepare.write_ratings(read_dataset(spark, folder), path)
    ratings = _with_list_lengths(
        prepare.read_ratings_of(
            spark, path, read_accepted_requests(spark, folder, "user_id")
        )
    )
    return ratings.select(
        *ratings.drop("epoch_s", "user_bucket").columns,
        col("user_bucket").cast("bigint"),
    )


def prepare_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Write the prepared movies table with each movie's text and subset flags."""
    titles = read_titles(spark, folder)
    split_ratings = splits.mark_training(read_rating_log(spark, folder))
    return _materialize_table(
        spark, "movies", lambda: prepare.movies_table(titles, split_ratings)
    )


def prepare_users(spark: SparkSession, folder: str) -> DataFrame:
    """Write the prepared users table with profile text, training history, held-out targets and subset flags."""
    dataset = read_dataset(spark, folder)
    enriched_ratings = validated_join(
        splits.temporal_split(dataset.log), dataset.titles, ["movie_id"]
    )
    return _materialize_table(
        spark, "users", lambda: prepare.users_table(dataset.profiles, enriched_ratings)
    )


def scan_subset(spark: SparkSession, folder: str) -> DataFrame:
    """Split the rating log and the ratings source file separately, then read their validation rows as one table."""
    scratch_dir = create_scratch_dir(spark, "flagged")
    parsed_ratings = RATINGS.accepted(
        RATINGS.own_lines(read_table(spark, folder, "file_lines"))
    )

    def write_split(source_name: str, ratings: DataFrame) -> str:
        split_ratings = splits.temporal_split(ratings.select(*RATINGS.fields))
        write_table(
            split_ratings.withColumn("source_name", lit(source_name)),
            f"{scratch_dir}/{source_name}",
        )
        return f"{scratch_dir}/{source_name}"

    paths = run_concurrently(
        spark,
        lambda: write_split("log", read_rating_log(spark, folder)),
        lambda: write_split("delivery", stage(parsed_ratings)),
    )
    return splits.read_subset(
        spark, paths, "val", ["source_name", "user_id", "movie_id", "rating"]
    )


def subset_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows and batches in each subset of the three prepared tables without building their array columns."""
    dataset = read_dataset(spark, folder)
    ratings = stage(
        splits.temporal_split(dataset.log).select("user_id", "movie_id", *splits.FLAGS)
    )
    user_flags = ratings.groupBy("user_id").agg(
        *(bool_or(flag).alias(flag) for flag in splits.FLAGS)
    )
    tables = {
        "ratings": ratings,
        "movies": prepare.movies_table(dataset.titles, ratings),
        "users": user_flags.join(dataset.profiles, "user_id", "left_semi"),
    }
    counts = (
        prepare.count_subsets(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def temporal_split(
    spark: SparkSession, folder: str, split: SplitSettings = DEFAULTS.split
) -> DataFrame:
    """Split each user's ratings chronologically, assigning the most active users' holdout to the validation set."""
    return splits.temporal_split(read_rating_log(spark, folder), split).drop("rating")


def temporal_split_by_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Split each movie's ratings chronologically, holding out the most recent ones."""
    split_ratings = splits.temporal_split(
        read_rating_log(spark, folder), SplitSettings(group="movie_id")
    )
    return split_ratings.select(
        "row_id", "movie_id", "epoch_s", "is_train", "is_val", "is_test"
    )


def validation_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count each user's held-out ratings and flag the top 20% of users by that count for validation."""
    return splits.validation_groups(
        splits.mark_training(read_rating_log(spark, folder))
    )


def rolling_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rating with all of the same user's ratings from the preceding four weeks."""
    ratings = with_window_history(
        read_rating_log(spark, folder),
        struct(*TIMELINE_ORDER),
        DEFAULTS.examples.window_s,
    )
    return ratings.select(
        "row_id",
        "user_id",
        "epoch_s",
        "history",
        size("history").cast("bigint").alias("history_len"),
    )


def split_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Collect each user's rated movies separately for the training and holdout splits."""
    targets = collect_split_targets(
        splits.mark_training(read_rating_log(spark, folder))
    )
    return targets.withColumn("target_len", size("target").cast("bigint"))


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate each registered user's history and target, keeping the latest rating per movie in each."""
    split_ratings = splits.mark_training(read_rating_log(spark, folder)).join(
        read_profiles(spark, folder), "user_id", "left_semi"
    )
    activity = when(col("is_train"), "history").otherwise("target")
    return deduplicate_ratings(
        split_ratings.withColumn("activity", activity), "user_id", "activity"
    )
