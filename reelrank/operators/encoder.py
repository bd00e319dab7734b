"""The sequence encoder shared by users and movies, applied to columns of vector sequences."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf

from reelrank.kernels import arrays
from reelrank.kernels.attention import Transformer, named_weights, weight_shapes
from reelrank.kernels.pooling import Sequences
from reelrank.settings import POOLING_MODES, EncoderSettings, require_choice

_INIT_STDDEV = 0.02


@dataclass(frozen=True, eq=False)
class SequenceEncoder:
    """Encoder settings and a flat float32 weight vector. Embeddings are computed in double precision."""

    shape: EncoderSettings
    weights: np.ndarray = field(repr=False)

    @classmethod
    def initial(cls, settings: EncoderSettings, seed: int = 0) -> SequenceEncoder:
        """Create an untrained encoder: gains are 1, biases and shifts are 0, and other weights are random normal."""
        weights = np.zeros(
            sum(map(math.prod, weight_shapes(settings).values())), np.float32
        )
        rng = np.random.default_rng(seed)
        for name, view in named_weights(settings, weights).items():
            if name.startswith("gain_"):
                view[:] = 1
            elif not name.startswith(("b_", "shift_")):
                view[:] = rng.normal(0, _INIT_STDDEV, view.shape)
        return cls(settings, weights)

    @classmethod
    def pooling_only(cls, width: int, mode: str = "mean") -> SequenceEncoder:
        """Create a baseline encoder that pools the text vectors directly and needs no training."""
        return cls.initial(EncoderSettings(width=width, layers=0, pooling=mode))

    def transformer(self) -> Transformer:
        """Build the underlying transformer model. Intended to be called once per task."""
        return Transformer(self.shape, self.weights.astype(np.float64))

    def embed(self, sequence: Column | str) -> Column:
        """Embed a sequence as a unit vector. All-zero vectors are masked; a fully masked sequence embeds to zero."""

        @arrow_udf("array<double>")
        def embed_sequences(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = self.transformer()
            for sequences in batches:
                vectors = arrays.to_matrix(sequences, self.shape.width)
                yield arrays.to_vectors(
                    model.embed(vectors, arrays.list_lengths(sequences))
                )

        return embed_sequences(sequence)

    def embed_single(self, vector: Column | str) -> Column:
        """Embed a single unit vector, such as a movie's. A pooling-only encoder returns it unchanged."""
        return self.embed(array(vector)) if self.shape.layers else array(vector)[0]


def pool(
    sequence: Column | str, width: int, modes: tuple[str, ...] = POOLING_MODES
) -> Column:
    """Return one struct per ``pooling_mode`` with the sequence's ``pooled`` vector and its normalized ``embedding``."""
    for mode in modes:
        require_choice("pooling mode", mode, POOLING_MODES)

    @arrow_udf(
        "array<struct<pooling_mode: string, pooled: array<double>, embedding: array<double>>>"
    )
    def pool_sequences(batch: pa.Array) -> pa.Array:
        vectors = arrays.to_matrix(batch, width)
        lengths = arrays.list_lengths(batch)
        masked = (Sequences(vectors, lengths, mode) for mode in modes)
        pooled = np.stack(
            [sequences.pool(sequences.vectors)[0] for sequences in masked], axis=1
        ).reshape(-1, width)
        columns = [
            pa.array(modes * len(batch)),
            arrays.to_vectors(pooled),
            arrays.to_vectors(arrays.normalize_rows(pooled)),
        ]
        entries = pa.StructArray.from_arrays(
            columns, ["pooling_mode", "pooled", "embedding"]
        )
        return arrays.to_lists(entries, np.full(len(batch), len(modes)))

    return pool_sequences(sequence)
