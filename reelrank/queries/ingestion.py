"""Queries for parsing source files, serialising movies and users as text, and validating ids and joins."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_if, lit, struct

from reelrank.functions.hashing import training_index
from reelrank.operators.joins import (
    DuplicateKeyError,
    find_duplicate_keys,
    validated_join,
)
from reelrank.session import run_concurrently
from reelrank.sources.delivery import (
    MOVIES,
    RATINGS,
    USERS,
    FileLayout,
    quarantine,
    read_raw_lines,
    unpack_delivery,
)
from reelrank.sources.scratch import create_scratch_dir
from reelrank.sources.storage import write_table
from reelrank.sources.tables import read_profiles, read_table, read_titles


def _read_file(spark: SparkSession, folder: str, layout: FileLayout) -> DataFrame:
    files = unpack_delivery(
        layout.own_lines(read_table(spark, folder, "file_lines")),
        create_scratch_dir(spark, "delivery"),
    )
    return layout.accepted(read_raw_lines(spark.read, files))


def read_movies_file(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the movies source file into typed rows."""
    return _read_file(spark, folder, MOVIES)


def read_users_file(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the users source file into typed rows. Zip codes remain strings to preserve leading zeros."""
    return _read_file(spark, folder, USERS)


def read_ratings_file(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the ratings source file into typed rows with UTC timestamps."""
    return _read_file(spark, folder, RATINGS)


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine each invalid source line with its rejection reason."""
    rejected = quarantine(read_table(spark, folder, "file_lines")).select(
        "line_id", "file_name", "reason", "raw_line"
    )
    return write_table(rejected, f"{create_scratch_dir(spark, 'delivery')}/quarantine")


def movie_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Serialise each movie as compact JSON for the text model."""
    return read_titles(spark, folder)


def user_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Serialise each user's attributes as compact JSON for the text model."""
    return read_profiles(spark, folder)


def _build_join_report(
    name: str, left: DataFrame, right: DataFrame, keys: list[str], cardinality: str
) -> DataFrame:
    try:
        joined = validated_join(
            left.select(*keys),
            right.select(*keys, lit(1).alias("partner")),
            keys,
            cardinality,
        )
        join_stats = joined.agg(
            struct(count("*"), count_if(col("partner").isNull()))
        ).scalar()
    except DuplicateKeyError:
        join_stats = lit(None)
    report = (
        find_duplicate_keys(left, keys)
        .agg(count("*").alias("repeated_left"))
        .withColumns(
            {
                "repeated_right": find_duplicate_keys(right, keys)
                .agg(count("*"))
                .scalar(),
                "outcome": join_stats.cast(
                    "struct<n_rows: bigint, n_unmatched: bigint>"
                ),
            }
        )
    )
    is_valid = col("outcome").isNotNull().alias("is_valid")
    return report.select(
        lit(name).alias("join_name"),
        "repeated_left",
        "repeated_right",
        is_valid,
        "outcome.*",
    )


def validated_joins(spark: SparkSession, folder: str) -> DataFrame:
    """Validate four joins against their declared cardinalities, reporting validity and unmatched row counts."""
    ratings, movies, users, scores = (
        read_table(spark, folder, name)
        for name in ("ratings", "movies", "user_profiles", "logged_scores")
    )
    join_specs = [
        ("ratings_movies", ratings, movies, ["movie_id"], "many_to_one"),
        ("ratings_users", ratings, users, ["user_id"], "many_to_one"),
        ("ratings_movies_strict", ratings, movies, ["movie_id"], "one_to_one"),
        ("scores_ratings", scores, ratings, ["user_id", "movie_id"], "many_to_one"),
    ]
    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *(partial(_build_join_report, *spec) for spec in join_specs)
        ),
    )


def hash_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Hash each user and movie id to a 32-bit training index, and count the ids of the same kind per index."""
    sources = [
        ("user", "user_profiles"),
        ("user", "ratings"),
        ("movie", "movies"),
        ("movie", "ratings"),
    ]
    ids = (
        read_table(spark, folder, table).select(
            lit(kind).alias("id_kind"), col(f"{kind}_id").alias("id")
        )
        for kind, table in sources
    )
    hashed_ids = (
        reduce(DataFrame.unionByName, ids)
        .dropna()
        .distinct()
        .withColumn("idx", training_index("id"))
    )
    return hashed_ids.withColumn(
        "n_sharing", count("*").over(Window.partitionBy("id_kind", "idx"))
    )
