"""Input features for the sequence encoder.

A user's sequence is their profile followed by their latest movies, newest first. A movie is a one-element sequence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, posexplode

from reelrank.functions.hashing import training_index
from reelrank.functions.vectors import attention_mask, collect_in_order
from reelrank.kernels import arrays
from reelrank.operators.encoder import SequenceEncoder
from reelrank.operators.text_models import TextModel
from reelrank.operators.vector_table import VectorReader, VectorTable, map_with_vectors
from reelrank.session import estimate_input_bytes, task_count, run_concurrently
from reelrank.sources.tables import Dataset

# Number of users whose sequences are materialized in memory at a time.
_CHUNK_USERS = 512
_CHUNK_EXAMPLES = 128


def build_text_vector_table(
    df: DataFrame, entity: str, width: int, text_model: TextModel | None = None
) -> VectorTable:
    """Build a ``text_vector`` lookup table for users or movies.

    Passing the model that produced the vectors allows them to be transferred in its compact encoding.
    """
    return VectorTable(
        df,
        f"{entity}_id",
        "text_vector",
        width,
        text_model and text_model.short_form(f"{entity}_text"),
    )


def movie_text_vectors(titles: DataFrame, text_model: TextModel) -> VectorTable:
    """Encode each movie's text and return the vectors as a lookup table."""
    return build_text_vector_table(
        text_model.with_vector(titles, "movie_text"),
        "movie",
        text_model.width,
        text_model,
    )


class TextVectors:
    """User and movie vector lookup tables, built from two DataFrames with a ``text_vector`` column."""

    def __init__(
        self,
        users: DataFrame,
        movies: DataFrame,
        width: int,
        text_model: TextModel | None = None,
    ):
        self.users = build_text_vector_table(users, "user", width, text_model)
        self.movies = build_text_vector_table(movies, "movie", width, text_model)

    def ready(self) -> TextVectors:
        """Eagerly broadcast or materialize both tables concurrently."""
        run_concurrently(
            self.users.rows.sparkSession, self.users.ready, self.movies.ready
        )
        return self

    def close(self) -> None:
        """Release both tables' broadcasts. Call this only when no query plan still needs them."""
        self.users.close()
        self.movies.close()

    @classmethod
    def of(cls, dataset: Dataset, text_model: TextModel) -> TextVectors:
        """Encode a dataset's profiles and titles."""
        profiles = text_model.with_vector(dataset.profiles, "user_text")
        return cls(
            profiles,
            text_model.with_vector(dataset.titles, "movie_text"),
            text_model.width,
            text_model,
        )


def with_text_sequence(users: DataFrame, titles: DataFrame) -> DataFrame:
    """Add ``texts`` to user records: the profile, then each recent movie's text (null for an unknown movie)."""
    recent_texts_df = (
        users.select("user_id", posexplode("recent_ids").alias("place", "movie_id"))
        .join(titles, "movie_id", "left")
        .groupBy("user_id")
        .agg(collect_in_order("movie_text", "place").alias("texts"))
    )
    texts = concat(array("user_text"), coalesce("texts", array()))
    return users.join(recent_texts_df, "user_id", "left").withColumn("texts", texts)


def encode_text_lists(
    df: DataFrame, texts_col: str, text_model: TextModel
) -> DataFrame:
    """Replace a non-empty list of texts with their vectors, ``inputs_embeds``. The other columns form the row key."""
    keys = [name for name in df.columns if name != texts_col]
    exploded_df = df.select(*keys, posexplode(texts_col).alias("place", "text"))
    compact_encoding = text_model.short_form("text")
    if not compact_encoding:
        encoded_df = text_model.with_vector(exploded_df, "text")
        return encoded_df.groupBy(*keys).agg(
            collect_in_order("text_vector", "place").alias("inputs_embeds")
        )
    encoded_col, decode = compact_encoding

    def build_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in arrays.chunks(batch, _CHUNK_USERS)
        ):
            vectors = arrays.to_vectors(decode(chunk["entries"].flatten()))
            sequences = arrays.to_lists(vectors, arrays.list_lengths(chunk["entries"]))
            yield chunk.select(keys).append_column("inputs_embeds", sequences)

    grouped_df = (
        exploded_df.withColumn("entry", encoded_col)
        .groupBy(*keys)
        .agg(collect_in_order("entry", "place").alias("entries"))
    )
    schema = ", ".join(
        [*map(" ".join, df.select(*keys).dtypes), "inputs_embeds array<array<double>>"]
    )
    return grouped_df.mapInArrow(build_sequences, schema)


def item_features(titles: DataFrame, text_model: TextModel) -> DataFrame:
    """Return each movie's hashed ``idx``, its text, and its one-element sequence ``inputs_embeds``."""
    return text_model.with_vector(titles, "movie_text").select(
        "movie_id",
        training_index("movie_id").alias("idx"),
        "movie_text",
        array("text_vector").alias("inputs_embeds"),
    )


def _map_sequences(
    users: DataFrame,
    movies: VectorTable,
    output_ddl: str,
    compute: Callable[[np.ndarray, np.ndarray], pa.Array],
    text_model: TextModel | None = None,
) -> DataFrame:
    """Replace the users' ``text_vector`` with a column computed from the vectors and lengths of their sequences."""
    compact_encoding = text_model and text_model.short_form("user_text")
    encoded_col, decode = compact_encoding or (
        col("text_vector"),
        partial(arrays.to_matrix, width=movies.width),
    )
    if text_model:
        users = users.withColumn("text_vector", encoded_col).drop("user_text")
    passthrough_df = users.drop("text_vector")
    passthrough_cols = passthrough_df.columns
    output_col = output_ddl.split()[0]

    def process_batches(
        batches: Iterator[pa.RecordBatch], read_movies: VectorReader
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in arrays.chunks(batch, _CHUNK_USERS)
        ):
            profiles = decode(chunk["text_vector"])
            recent_ids = chunk["recent_ids"]
            sequences = arrays.prepend(
                profiles, read_movies(recent_ids), arrays.list_lengths(recent_ids)
            )
            yield chunk.select(passthrough_cols).append_column(
                output_col, compute(*sequences)
            )

    schema = ", ".join(
        [*(f"{name} {dtype}" for name, dtype in passthrough_df.dtypes), output_ddl]
    )
    if movies.shared_reader():
        users = users.repartition(
            task_count(users.sparkSession, estimate_input_bytes(users)), "user_id"
        )
    return map_with_vectors(
        users, {"recent_ids": movies}, process_batches, schema, "user_id"
    )


def user_features(
    users: DataFrame, movies: VectorTable, text_model: TextModel | None = None
) -> DataFrame:
    """Build the hashed ``idx``, ``inputs_embeds`` and ``attention_mask`` for user records with a ``text_vector``.

    Ids are hashed first so that the sequences are not held up by a second Python worker. See ``embed_users`` for
    how ``text_model`` is used.
    """
    idx = training_index("user_id").alias("idx")
    sequences_df = _map_sequences(
        users.select(
            "user_id",
            idx,
            "text_vector",
            "recent_ids",
            *["user_text"] * bool(text_model),
        ),
        movies,
        "inputs_embeds array<array<double>>",
        lambda vectors, lengths: arrays.to_lists(arrays.to_vectors(vectors), lengths),
        text_model,
    )
    mask = attention_mask("inputs_embeds").alias("attention_mask")
    return sequences_df.select("user_id", "idx", "inputs_embeds", mask)


def embed_users(
    users: DataFrame,
    movies: VectorTable,
    encoder: SequenceEncoder,
    text_model: TextModel | None = None,
) -> DataFrame:
    """Add an ``embedding`` to user records that have a ``text_vector`` and ``recent_ids``.

    If the model that produced the vector from ``user_text`` is given, its compact encoding is shuffled instead of
    the text and the vector.
    """

    def embed(vectors: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return arrays.to_vectors(encoder.transformer().embed(vectors, lengths))

    return _map_sequences(users, movies, "embedding array<double>", embed, text_model)


def with_example_diagnostics(examples: DataFrame, vectors: TextVectors) -> DataFrame:
    """Add diagnostic metrics that show whether examples carry any signal before a model is trained on them.

    ``n_unmasked`` counts the non-zero vectors in the user's sequence. ``pos_dot`` and ``neg_dot`` are the dot products
    of the sequence's sum with the rated movie and with the negative sample.
    """
    input_cols = examples.columns

    def append_diagnostics(
        batches: Iterator[pa.RecordBatch],
        read_users: VectorReader,
        read_movies: VectorReader,
    ) -> Iterator[pa.RecordBatch]:
        def compute_metrics(
            chunk: pa.RecordBatch,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            profiles = read_users(chunk["users"])
            movie_vectors = read_movies(chunk["movies"])
            offsets = arrays.starts(arrays.list_lengths(chunk["movies"]))
            is_unmasked = arrays.row_dots(movie_vectors, movie_vectors) > 0
            positives = movie_vectors[offsets]
            negatives = movie_vectors[offsets + 1]
            is_unmasked[offsets], is_unmasked[offsets + 1] = profiles.any(axis=1), False
            sequence_sums = (
                profiles
                + np.add.reduceat(movie_vectors, offsets)
                - positives
                - negatives
            )
            n_unmasked = np.add.reduceat(is_unmasked, offsets, dtype=np.int32)
            return (
                n_unmasked,
                arrays.row_dots(sequence_sums, positives),
                arrays.row_dots(sequence_sums, negatives),
            )

        arrays.configure_allocator()
        for batch in batches:
            metrics = map(
                np.concatenate,
                zip(*map(compute_metrics, arrays.chunks(batch, _CHUNK_EXAMPLES))),
            )
            yield pa.record_batch(
                [*batch.select(input_cols).columns, *metrics],
                [*input_cols, "n_unmasked", "pos_dot", "neg_dot"],
            )

    id_lists = {
        "users": array("user_id"),
        "movies": concat(array("movie_id", "neg_movie_id"), "history_ids"),
    }
    schema = ", ".join(
        [
            *map(" ".join, examples.dtypes),
            "n_unmasked int, pos_dot double, neg_dot double",
        ]
    )
    tables = {"users": vectors.ready().users, "movies": vectors.movies}
    return map_with_vectors(
        examples.withColumns(id_lists), tables, append_diagnostics, schema, "row_id"
    )
