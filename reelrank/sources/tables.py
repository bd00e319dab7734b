"""Schemas and readers for the input tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.functions.texts import movie_text, split_genres, user_text
from reelrank.operators.joins import join_by_id
from reelrank.session import tune

_ACTIVITY_TYPE = "array<struct<ts: timestamp_ntz, rating: int, movie_id: bigint, movie_text: string>>"

SCHEMAS = {
    "ratings": "row_id bigint, user_id bigint, movie_id bigint, rating int, epoch_s int",
    "movies": "movie_id bigint, title string, genres string",
    "user_profiles": "user_id bigint, gender string, age int, occupation int, zipcode string",
    "file_lines": "line_id bigint, file_name string, raw_line binary",
    "requests": (
        "request_id bigint, received_at timestamp_ntz, endpoint string, user_id bigint, user_text string, "
        f"history {_ACTIVITY_TYPE}, target {_ACTIVITY_TYPE}, movie_id bigint, movie_text string, "
        "inputs_embeds array<array<float>>, embedding array<float>, exclude_item_ids array<bigint>, top_k int"
    ),
    "logged_scores": "user_id bigint, ranker string, movie_id bigint, score double",
    "token_vectors": "token string, vec array<float>",
}


@dataclass(frozen=True)
class Dataset:
    """Input DataFrames common to all jobs.

    ``log`` holds complete ratings (``user_id``, ``movie_id``, ``rating``, ``epoch_s`` and a unique ``row_id``).
    ``titles`` holds one ``movie_text`` per ``movie_id``, and ``profiles`` holds one ``user_text`` per ``user_id``.
    """

    log: DataFrame
    titles: DataFrame
    profiles: DataFrame

    def of_users(self, users: DataFrame) -> Dataset:
        """Filter ratings and profiles to the given users. Temporal splits are per user, so they are unaffected."""
        user_ids = users.select("user_id").distinct()
        log, profiles = (
            join_by_id(df, user_ids, "user_id", "left_semi")
            for df in (self.log, self.profiles)
        )
        return Dataset(log, self.titles, profiles)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the input table at ``<input_dir>/<name>.parquet`` with its predefined schema."""
    return tune(spark).read.schema(SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")


def filter_complete_ratings(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id``, ``movie_id``, ``rating`` or ``epoch_s``."""
    return ratings.dropna(subset=["user_id", "movie_id", "rating", "epoch_s"])


def read_rating_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ratings table, dropping incomplete rows."""
    return filter_complete_ratings(read_table(spark, input_dir, "ratings"))


def read_titles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read movies and serialize each one as compact JSON for the text model."""
    movies = read_table(spark, input_dir, "movies")
    return movies.withColumn("genres", split_genres("genres")).select(
        "movie_id", movie_text()
    )


def read_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read user profiles and serialize each one as compact JSON for the text model."""
    return read_table(spark, input_dir, "user_profiles").select("user_id", user_text())


def read_dataset(spark: SparkSession, input_dir: str) -> Dataset:
    """Read the rating log, titles and profiles from the input directory."""
    return Dataset(
        read_rating_log(spark, input_dir),
        read_titles(spark, input_dir),
        read_profiles(spark, input_dir),
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, with size statistics available to the optimiser."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
