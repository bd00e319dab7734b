"""Shared helpers for loading query inputs from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.audience import Audience
from reelrank.operators.catalogue import Catalogue
from reelrank.operators.requests import accepted
from reelrank.operators.serving import Recommender
from reelrank.operators.text_models import TextModel, TokenVectors
from reelrank.sources.tables import read_dataset, read_table, read_titles
from reelrank.stores.checkpoints import Checkpoint, load_checkpoint


def read_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Read the encoder checkpoints table."""
    return spark.read.parquet(f"{folder}/encoder_checkpoints.parquet")


def load_serving_checkpoint(spark: SparkSession, folder: str) -> Checkpoint:
    """Load the serving checkpoint, which is the one with the highest id."""
    return load_checkpoint(read_checkpoints(spark, folder))


def read_accepted_requests(
    spark: SparkSession, folder: str, *endpoints: str
) -> DataFrame:
    """Read the valid, deduplicated requests for the given endpoints."""
    return accepted(read_table(spark, folder, "requests"), *endpoints)


def build_text_catalogue(
    spark: SparkSession, folder: str, text_model: TextModel | None = None
) -> Catalogue:
    """Build a movie catalogue that uses exact search over text vectors."""
    text_model = text_model or TokenVectors.read(spark, folder)
    movie_vectors = text_model.with_vector(read_titles(spark, folder), "movie_text")
    return Catalogue.of(
        movie_vectors, text_model.width, text_model=text_model
    ).searched_by("exact")


def load_serving_model(
    spark: SparkSession, folder: str, method: str = "exact"
) -> Recommender:
    """Load the serving model and its movie catalogue directly from the input tables."""
    text_model = TokenVectors.read(spark, folder)
    encoder = load_serving_checkpoint(spark, folder).encoder
    catalogue = (
        build_text_catalogue(spark, folder, text_model)
        .embedded_by(encoder)
        .searched_by(method)
    )
    return Recommender(text_model, encoder, catalogue.ready())


def load_requested_users(
    spark: SparkSession, folder: str, requests: DataFrame
) -> Audience:
    """Load the users referenced by the stored ``requests``. Only their ratings are split and summarised."""
    return Audience.of(read_dataset(spark, folder).of_users(requests))
