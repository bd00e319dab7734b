"""Compute losses and in-batch negatives over a DataFrame of batch records.

Batch size is bounded by configuration, so each user-by-candidate distance matrix is computed with one small matrix
multiplication inside a task. Pairwise distances are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, count, flatten, transform

from reelrank.kernels import arrays
from reelrank.kernels.objective import Objective, negative_mask
from reelrank.kernels.ranking import SCORE_SCALE
from reelrank.operators.encoder import SequenceEncoder
from reelrank.operators.features import TextVectors
from reelrank.operators.vector_table import (
    RowsWithVectors,
    VectorReader,
    attach_vectors,
)
from reelrank.settings import DEFAULTS, LOSSES, LossSettings

# Target number of examples per stack of batches scored together.
_STACK_ROWS = 1024


class BatchStack:
    """Consecutive batch records of equal size, with ids and ratings as (batch, slot) matrices."""

    def __init__(self, records: pa.RecordBatch):
        self.records = records
        self.batch_ids = arrays.to_numpy(records["batch_id"])
        self.ratings, self.user_ids = self.column("ratings"), self.column("user_ids")
        self.candidate_ids = np.hstack(
            [self.column("movie_ids"), self.column("neg_movie_ids")]
        )

    @classmethod
    def split(cls, record_batches: Iterable[pa.RecordBatch]) -> Iterator[BatchStack]:
        """Split a partition's records into stacks of bounded size, preserving order."""
        arrays.configure_allocator()
        for records in record_batches:
            sizes = arrays.to_numpy(records["batch_size"])
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(sizes, prepend=0)), len(sizes)]
            ):
                yield from map(
                    cls,
                    arrays.chunks(
                        records[start:end], max(1, _STACK_ROWS // sizes[start])
                    ),
                )

    def column(self, name: str) -> np.ndarray:
        """Return a list column as a matrix."""
        return arrays.flat(self.records[name]).reshape(len(self.records), -1)

    def sequences(
        self, read_users: VectorReader, read_movies: VectorReader
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors and lengths of all sequences, ordered by batch with candidates before users."""
        n_batches, size = self.ratings.shape
        lengths = np.ones((n_batches, 3 * size), np.int64)
        lengths[:, -size:] = (
            self.column("history_lens")
            if "history_lens" in self.records.schema.names
            else 0
        )
        profile_offsets = (
            arrays.starts(lengths.ravel()).reshape(lengths.shape)[:, -size:].ravel()
        )
        users = read_users(self.records["user_ids"])
        movies = read_movies(self.records["all_movie_ids"])
        lengths[:, -size:] += 1
        return np.insert(movies, profile_offsets, users, axis=0), lengths.ravel()

    def objective(
        self,
        embeddings: np.ndarray,
        settings: LossSettings,
        batch_slice: slice = slice(None),
    ) -> Objective:
        """Build the objective for the batches in ``batch_slice``, given one embedding per sequence in the slice."""
        size = self.ratings.shape[1]
        by_batch = embeddings.reshape(-1, 3 * size, embeddings.shape[1])
        labels = (
            self.ratings[batch_slice],
            self.user_ids[batch_slice],
            self.candidate_ids[batch_slice],
        )
        return Objective(by_batch[:, -size:], by_batch[:, :-size], *labels, settings)


def attach_batch_vectors(
    batches: DataFrame, vectors: TextVectors, n_blocks: int | None = None
) -> RowsWithVectors:
    """Attach the user and movie vector readers required by ``BatchStack.sequences`` to batch records.

    Without histories, users are represented by their profile only. ``n_blocks`` distributes batches by ``block``.
    """
    movie_ids = concat("movie_ids", "neg_movie_ids")
    if "history_ids" in batches.columns:
        movie_ids = concat(movie_ids, flatten("history_ids"))
        batches = batches.withColumn(
            "history_lens", transform("history_ids", lambda ids: F.size(ids))
        )
    records = batches.withColumn("all_movie_ids", movie_ids).drop("history_ids")
    return attach_vectors(
        records,
        {"user_ids": vectors.users, "all_movie_ids": vectors.movies},
        "batch_id",
        n_blocks,
    )


def map_batches(
    batches: DataFrame,
    vectors: TextVectors,
    func: Callable[..., Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func(record_batches, read_users, read_movies)`` to batch records."""
    input_df, run = attach_batch_vectors(batches, vectors)
    return input_df.mapInArrow(lambda record_batches: run(func, record_batches), schema)


def compute_alignment_loss(ratings: DataFrame, vectors: TextVectors) -> DataFrame:
    """Compute the alignment ``loss`` on text vectors for each batch of ratings, identified by ``batch_id``.

    This loss uses no negatives, so no distance matrix is needed.
    """
    expand_users = vectors.users.expand
    expand_movies = vectors.movies.expand

    @arrow_udf("double")
    def distance(users: pa.Array, movies: pa.Array) -> pa.Array:
        chunks = zip(
            arrays.chunks(users, _STACK_ROWS), arrays.chunks(movies, _STACK_ROWS)
        )
        diffs = (
            expand_users(user_chunk) - expand_movies(movie_chunk)
            for user_chunk, movie_chunk in chunks
        )
        return pa.array(
            np.concatenate(
                [np.empty(0), *(arrays.row_dots(diff, diff) / 2 for diff in diffs)]
            )
        )

    ratings = vectors.users.with_entries(ratings, "user_id", "user_entry")
    ratings = vectors.movies.with_entries(ratings, "movie_id", "movie_entry")
    batch_size = count("*").cast("int")
    loss = F.sum(col("rating") * distance("user_entry", "movie_entry"))
    return ratings.groupBy("batch_id").agg(
        batch_size.alias("batch_size"), loss.alias("loss")
    )


def compute_batch_losses(
    batches: DataFrame,
    vectors: TextVectors,
    names: Sequence[str] = LOSSES,
    settings: LossSettings = DEFAULTS.loss,
    encoder: SequenceEncoder | list[SequenceEncoder] | None = None,
) -> DataFrame:
    """Return one row per batch with the requested losses, each summed over the batch's rows.

    ``names`` accepts the nine losses plus ``repelling``, ``user_spread`` and ``item_spread``. Without an encoder,
    text vectors are used directly as embeddings. With a list of encoders, each batch's vectors are looked up once and
    the result has one row per batch and zero-based ``encoder`` index.
    """
    encoders = encoder if isinstance(encoder, list) else [encoder]

    def score_partition(
        record_batches: Iterator[pa.RecordBatch], *readers: VectorReader
    ) -> Iterator[pa.RecordBatch]:
        models = [enc and enc.transformer() for enc in encoders]
        for records in record_batches:
            losses_by_model = [[] for _ in models]
            for stack in BatchStack.split([records]):
                inputs, lengths = stack.sequences(*readers)
                for model, model_losses in zip(models, losses_by_model):
                    objective = stack.objective(
                        model.embed(inputs, lengths) if model else inputs, settings
                    )
                    model_losses.append([objective.term(name).value for name in names])
            for index, model_losses in enumerate(losses_by_model):
                losses = dict(zip(names, np.hstack(model_losses))) | {
                    "encoder": np.full(len(records), index, np.int32)
                }
                yield pa.record_batch(
                    {
                        "batch_id": records["batch_id"],
                        "batch_size": records["batch_size"],
                        **losses,
                    }
                )

    input_df = (
        batches.drop("row_ids") if encoder else batches.drop("row_ids", "history_ids")
    )
    schema = ", ".join(
        [
            "batch_id bigint",
            "batch_size int",
            *(f"{name} double" for name in names),
            "encoder int",
        ]
    )
    losses_df = map_batches(input_df, vectors, score_partition, schema)
    return losses_df if isinstance(encoder, list) else losses_df.drop("encoder")


def in_batch_negatives(batches: DataFrame) -> DataFrame:
    """Return each row's valid ``negatives`` as indices into its batch's candidates."""

    def find_negatives(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for stack in BatchStack.split(record_batches):
            mask = negative_mask(stack.user_ids, stack.candidate_ids)
            batch, slot = np.indices(mask.shape[:2], np.int32).reshape(2, -1)
            counts = mask.sum(axis=2, dtype=np.int32).ravel()
            yield pa.record_batch(
                {
                    "batch_id": stack.batch_ids[batch],
                    "slot": slot,
                    "row_id": stack.column("row_ids").ravel(),
                    "n_negatives": counts,
                    "negatives": arrays.to_lists(
                        (np.flatnonzero(mask) % mask.shape[2]).astype(np.int32), counts
                    ),
                }
            )

    return batches.mapInArrow(
        find_negatives,
        "batch_id bigint, slot int, row_id bigint, n_negatives int, negatives array<int>",
    )


def hard_negatives(
    batches: DataFrame, vectors: TextVectors, settings: LossSettings
) -> DataFrame:
    """Mine hard negatives for each row, ranked by their hinge ``term`` on text vectors."""

    def mine_negatives(
        record_batches: Iterator[pa.RecordBatch], *readers: VectorReader
    ) -> Iterator[pa.RecordBatch]:
        for stack in BatchStack.split(record_batches):
            objective = stack.objective(stack.sequences(*readers)[0], settings)
            hinge_terms = np.maximum(objective.violations(), 0)
            sort_keys = np.where(
                objective.is_negative, -np.rint(hinge_terms * SCORE_SCALE), np.inf
            )
            hardest = np.argsort(sort_keys, axis=2, kind="stable")[
                ..., : objective.mined_count()
            ]
            batch, slot, rank_idx = np.nonzero(
                np.take_along_axis(objective.is_negative, hardest, axis=2)
            )
            candidate = hardest[batch, slot, rank_idx]
            yield pa.record_batch(
                {
                    "row_id": stack.column("row_ids")[batch, slot],
                    "rank": (rank_idx + 1).astype(np.int32),
                    "candidate": candidate.astype(np.int32),
                    "movie_id": objective.candidate_ids[batch, candidate],
                    "distance": objective.distance[batch, slot, candidate],
                    "term": hinge_terms[batch, slot, candidate],
                }
            )

    schema = "row_id bigint, rank int, candidate int, movie_id bigint, distance double, term double"
    return map_batches(batches.drop("history_ids"), vectors, mine_negatives, schema)
