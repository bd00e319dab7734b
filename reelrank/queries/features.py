"""Queries for text vectors, encoder inputs and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline_outer, size

from reelrank.functions.vectors import PAD_SIDES, attention_mask
from reelrank.operators import features
from reelrank.operators.audience import Audience, summarise_users
from reelrank.operators.batching import pad_in_batches
from reelrank.operators.encoder import pool
from reelrank.operators.requests import INLINE_FEATURE_ENDPOINTS
from reelrank.operators.sentence_model import SentenceModel
from reelrank.operators.serving import build_inline_features
from reelrank.operators.text_models import HashedTokens, TextModel, TokenVectors
from reelrank.operators.vector_table import VectorTable
from reelrank.queries.inputs import read_accepted_requests, load_serving_checkpoint
from reelrank.session import run_concurrently
from reelrank.settings import DEFAULTS
from reelrank.sources.scratch import create_scratch_dir, stage
from reelrank.sources.storage import write_table
from reelrank.sources.tables import read_dataset, read_profiles, read_titles


def _load_active_user_inputs(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, VectorTable, TextModel]:
    dataset = read_dataset(spark, folder)
    text_model = TokenVectors.read(spark, folder)
    audience, movie_vectors = run_concurrently(
        spark,
        lambda: Audience.of(dataset),
        lambda: features.movie_text_vectors(dataset.titles, text_model).ready(),
    )
    return (
        text_model.with_vector(audience.subset(), "user_text"),
        movie_vectors,
        text_model,
    )


def encode_text(
    spark: SparkSession, folder: str, text_model: TextModel | None = None
) -> DataFrame:
    """Encode each distinct movie and user text and write the vectors. Uses the stored token vectors by default."""
    text_model = text_model or TokenVectors.read(spark, folder)
    texts = (
        read_titles(spark, folder)
        .select("movie_text")
        .union(read_profiles(spark, folder).select("user_text"))
    )
    return write_table(
        text_model.encode_distinct(texts),
        f"{create_scratch_dir(spark, 'texts')}/text_vectors",
    )


def encode_text_hashed(spark: SparkSession, folder: str) -> DataFrame:
    """Write a 384-dimensional vector per distinct text using feature hashing, so no token is out of vocabulary."""
    return encode_text(spark, folder, HashedTokens())


def encode_text_pretrained(spark: SparkSession, folder: str) -> DataFrame:
    """Write a vector per distinct text using the ONNX model in the ``sentence_model`` subfolder."""
    return encode_text(
        spark, folder, SentenceModel.read(spark, f"{folder}/sentence_model")
    )


def text_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each registered user's encoder input texts and the number of training ratings dropped by truncation."""
    dataset = read_dataset(spark, folder)
    users = stage(
        summarise_users(dataset.log, dataset.profiles).dropna(subset=["user_text"])
    )
    n_dropped = col("n_train") - size("recent_ids")
    return features.with_text_sequence(users, dataset.titles).select(
        "user_id",
        col("recent_ids").alias("movie_ids"),
        "texts",
        n_dropped.alias("n_dropped"),
    )


def item_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the model input features for each movie."""
    return features.item_features(
        read_titles(spark, folder), TokenVectors.read(spark, folder)
    )


def user_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the model input features for each active user."""
    return features.user_features(*_load_active_user_inputs(spark, folder))


def request_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the input embeddings and attention mask for each movie or user supplied inline in a request."""
    requests = read_accepted_requests(spark, folder, *INLINE_FEATURE_ENDPOINTS)
    model_inputs = build_inline_features(
        requests, TokenVectors.read(spark, folder), DEFAULTS.encoder.max_len
    )
    return model_inputs.select(
        "request_id",
        "inputs_embeds",
        attention_mask("inputs_embeds").alias("attention_mask"),
    )


def user_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embed each active user from their profile and latest training movies."""
    (users, movie_vectors, text_model), checkpoint = run_concurrently(
        spark,
        lambda: _load_active_user_inputs(spark, folder),
        lambda: load_serving_checkpoint(spark, folder),
    )
    embeddings = features.embed_users(
        users, movie_vectors, checkpoint.encoder, text_model
    )
    return embeddings.select(
        "user_id", (size("recent_ids") + 1).alias("seq_len"), "embedding"
    )


def pad_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pad ``embed_query`` sequences to the longest in their batch, once per padding side, and add attention masks."""
    requests = stage(
        read_accepted_requests(spark, folder, "embed_query").select(
            "request_id", "inputs_embeds"
        )
    )
    embedding_dim = DEFAULTS.encoder.width
    batch_size = DEFAULTS.examples.batch_size
    padded = pad_in_batches(
        requests, "request_id", "inputs_embeds", embedding_dim, batch_size, PAD_SIDES
    )
    return padded.select(
        "request_id", "pad_side", "batch_id", "n_added", "padded", "attention_mask"
    )


def pool_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pool each ``embed_query`` sequence into one vector for each of the six pooling modes."""
    requests = read_accepted_requests(spark, folder, "embed_query")
    return requests.select(
        "request_id", inline_outer(pool("inputs_embeds", DEFAULTS.encoder.width))
    )


def encode_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Embed each ``embed_query`` sequence with the serving encoder."""
    embedding = load_serving_checkpoint(spark, folder).encoder.embed("inputs_embeds")
    return read_accepted_requests(spark, folder, "embed_query").select(
        "request_id", embedding.alias("embedding")
    )
