"""Sequence encoder kernels: a post-norm transformer (Devlin et al., 2019), pooled to a unit vector.

Each operation returns its output and a backward function that backpropagates a gradient through it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cache

import numpy as np

from reelrank.kernels.arrays import (
    inverse_norms,
    configure_allocator,
    positions_in_list,
    row_dots,
    starts,
)
from reelrank.kernels.pooling import Backward, Sequences
from reelrank.settings import EncoderSettings

_NORM_EPSILON = 1e-12
# Number of vectors encoded per chunk; small enough for the intermediate arrays to fit in the CPU cache.
_CHUNK_VECTORS = 1024
# Width of a length bucket. Sequences in a bucket are padded to the same length and batched for attention.
_BAND_WIDTH = 8
# Attention scores up to this magnitude can be exponentiated without subtracting the max, even in float32.
_MAX_SAFE_EXPONENT = 40.0
# NumPy has no erf. A lookup table on this grid approximates it to about 1e-13 in float64.
_GRID_STEPS = 512
_GRID_LIMIT = 9


def weight_shapes(settings: EncoderSettings) -> dict[str, tuple[int, ...]]:
    """Return the name and shape of every weight, in storage order."""
    if not settings.layers:
        return {}
    vector_shape = (settings.width,)
    matrix_shape = (settings.width, settings.width)
    shapes = {"pos_emb": (settings.max_len, settings.width), "seg_emb": vector_shape}
    for layer, suffix in enumerate(_layer_suffixes(settings)):
        for name in "qkvo12":
            shapes |= {
                f"w_{name}{suffix}": matrix_shape,
                f"b_{name}{suffix}": vector_shape,
            }
        for name in "12" if layer else "012":
            shapes |= {
                f"gain_{name}{suffix}": vector_shape,
                f"shift_{name}{suffix}": vector_shape,
            }
    return shapes


def named_weights(
    settings: EncoderSettings, flat_weights: np.ndarray
) -> dict[str, np.ndarray]:
    """Return views into a flat weight vector, keyed by weight name."""
    views, offset = {}, 0
    for name, shape in weight_shapes(settings).items():
        views[name] = flat_weights[offset : offset + math.prod(shape)].reshape(shape)
        offset += views[name].size
    return views


def _layer_suffixes(settings: EncoderSettings) -> list[str]:
    return [f"_layer{layer + 1}" if layer else "" for layer in range(settings.layers)]


class Dropout:
    """Inverted dropout: zeroes random elements and rescales the rest to preserve the expected value."""

    def __init__(self, rate: float, seed: Sequence[int] = (0,)):
        self._rate = rate
        self._random = np.random.default_rng(seed) if rate else None

    def __call__(self, x: np.ndarray) -> tuple[np.ndarray, Backward]:
        if not self._rate:
            return x, lambda grad: grad
        mask = (self._random.random(x.shape, np.float32) >= self._rate).astype(
            x.dtype
        ) / (1 - self._rate)
        return x * mask, lambda grad: grad * mask


NO_DROPOUT = Dropout(0)


class Transformer:
    """Transformer encoder backed by a flat weight vector. Computation uses the dtype of the weights."""

    def __init__(self, settings: EncoderSettings, flat_weights: np.ndarray):
        self.shape = settings
        self.dtype = flat_weights.dtype
        self.gradient = np.zeros_like(flat_weights)
        self._weights = named_weights(settings, flat_weights)
        self._slopes = named_weights(settings, self.gradient)
        self._average = np.full(settings.width, 1 / settings.width, self.dtype)
        self._taylor = _normal_cdf_series(self.dtype)
        configure_allocator()

    def embed(self, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute one embedding per sequence, processing sequences of similar length in small chunks."""
        embeddings = np.zeros((len(lengths), self.shape.width), self.dtype)
        offsets = starts(lengths)
        order = np.argsort(lengths, kind="stable")
        chunk_ids = starts(lengths[order]) // _CHUNK_VECTORS
        for chunk in np.split(order, np.flatnonzero(np.diff(chunk_ids)) + 1):
            rows = np.repeat(offsets[chunk], lengths[chunk]) + positions_in_list(
                lengths[chunk]
            )
            embeddings[chunk] = self.forward(vectors[rows], lengths[chunk])[0]
        return embeddings

    def forward(
        self, vectors: np.ndarray, lengths: np.ndarray, dropout: Dropout = NO_DROPOUT
    ) -> tuple[np.ndarray, Backward]:
        """Return sequence embeddings and a backward function mapping embedding gradients to weight gradients."""
        sequences = Sequences(
            vectors.astype(self.dtype, copy=False), lengths, self.shape.pooling
        )
        x, backward_fns = sequences.vectors, []
        if self.shape.layers:
            x, positions_backward = self._add_positions(sequences)
            x, dropout_backward = dropout(x)
            backward_fns += [positions_backward, dropout_backward]
        for suffix in _layer_suffixes(self.shape):
            x, attention_backward = self._attention_block(x, sequences, suffix, dropout)
            x, feed_forward_backward = self._feed_forward_block(x, suffix, dropout)
            backward_fns += [attention_backward, feed_forward_backward]
        pooled, pool_backward = sequences.pool(x)
        scale = inverse_norms(pooled)
        embeddings = pooled * scale

        def backward(grad: np.ndarray) -> np.ndarray:
            grad = pool_backward(
                (grad - embeddings * row_dots(grad, embeddings)[:, None]) * scale
            )
            for backward_fn in reversed(backward_fns):
                grad = backward_fn(grad)
            return self.gradient

        return embeddings, backward

    def _add_positions(self, sequences: Sequences) -> tuple[np.ndarray, Backward]:
        pos_seg_emb = self._weights["pos_emb"] + self._weights["seg_emb"]
        x, norm_backward = self._norm(
            sequences.vectors + pos_seg_emb[sequences.position], "0"
        )

        def backward(grad: np.ndarray) -> np.ndarray:
            grad = norm_backward(grad)
            self._slopes["pos_emb"][:] = (
                np.eye(self.shape.max_len, dtype=self.dtype)[sequences.position].T
                @ grad
            )
            self._slopes["seg_emb"][:] = self._slopes["pos_emb"].sum(axis=0)
            return grad

        return x, backward

    def _attention_block(
        self, x: np.ndarray, sequences: Sequences, suffix: str, dropout: Dropout
    ) -> tuple[np.ndarray, Backward]:
        y, qkv_backward = self._dense(x, "q" + suffix, "k" + suffix, "v" + suffix)
        y, attention_backward = _attend(y, sequences, self.shape.heads, dropout)
        y, output_backward = self._dense(y, "o" + suffix)
        y, dropout_backward = dropout(y)
        y, norm_backward = self._norm(np.add(y, x, out=y), "1" + suffix)

        def backward(grad: np.ndarray) -> np.ndarray:
            grad = norm_backward(grad)
            return grad + qkv_backward(
                attention_backward(output_backward(dropout_backward(grad)))
            )

        return y, backward

    def _feed_forward_block(
        self, x: np.ndarray, suffix: str, dropout: Dropout
    ) -> tuple[np.ndarray, Backward]:
        y, dense1_backward = self._dense(x, "1" + suffix)
        y, gelu_backward = self._gelu(y)
        y, dense2_backward = self._dense(y, "2" + suffix)
        y, dropout_backward = dropout(y)
        y, norm_backward = self._norm(np.add(y, x, out=y), "2" + suffix)

        def backward(grad: np.ndarray) -> np.ndarray:
            grad = norm_backward(grad)
            return grad + dense1_backward(
                gelu_backward(dense2_backward(dropout_backward(grad)))
            )

        return y, backward

    def _dense(self, x: np.ndarray, *names: str) -> tuple[np.ndarray, Backward]:
        """Apply one or more dense layers to ``x`` and concatenate their outputs."""
        weight = np.concatenate([self._weights["w_" + name] for name in names])
        y = x @ weight.T
        y += np.concatenate([self._weights["b_" + name] for name in names])

        def backward(grad: np.ndarray) -> np.ndarray:
            grad_weight = (grad.T @ x).reshape(len(names), -1, x.shape[1])
            grad_bias = (np.ones(len(grad), self.dtype) @ grad).reshape(len(names), -1)
            for i, name in enumerate(names):
                self._slopes["w_" + name][:], self._slopes["b_" + name][:] = (
                    grad_weight[i],
                    grad_bias[i],
                )
            return grad @ weight

        return y, backward

    def _norm(self, x: np.ndarray, name: str) -> tuple[np.ndarray, Backward]:
        """Apply layer normalization. ``x`` is standardized in place."""
        gain = self._weights["gain_" + name]
        x -= (x @ self._average)[:, None]
        inv_std = (
            1 / np.sqrt(row_dots(x, x) / self.shape.width + _NORM_EPSILON)[:, None]
        )
        x *= inv_std
        y = x * gain
        y += self._weights["shift_" + name]

        def backward(grad: np.ndarray) -> np.ndarray:
            self._slopes["gain_" + name][:] = np.einsum("ij,ij->j", grad, x)
            self._slopes["shift_" + name][:] = np.einsum("ij->j", grad)
            grad = grad * gain
            grad -= (
                x * (row_dots(grad, x) / self.shape.width)[:, None]
                + (grad @ self._average)[:, None]
            )
            return np.multiply(grad, inv_std, out=grad)

        return y, backward

    def _gelu(self, x: np.ndarray) -> tuple[np.ndarray, Backward]:
        """Apply GELU, approximating the normal CDF by its Taylor series around the nearest grid point."""
        delta = np.clip(x, -_GRID_LIMIT, _GRID_LIMIT)
        delta += _GRID_LIMIT
        delta *= _GRID_STEPS
        nearest = np.rint(delta)
        delta -= nearest
        grid_indices = nearest.astype(np.intp)
        terms = [
            coefficients.take(grid_indices, mode="clip")
            for coefficients in self._taylor
        ]
        cdf = terms[-1].copy()
        for term in terms[-2::-1]:
            cdf *= delta
            cdf += term
        return x * cdf, lambda grad: grad * (
            cdf + x * np.exp(-0.5 * x * x) / math.sqrt(2 * math.pi)
        )


@cache
def _normal_cdf_series(dtype: np.dtype) -> np.ndarray:
    """Tabulate normal CDF Taylor coefficients per grid point, in grid-step units, to the order ``dtype`` needs."""
    grid = (
        np.arange(-_GRID_LIMIT * _GRID_STEPS, _GRID_LIMIT * _GRID_STEPS + 1)
        / _GRID_STEPS
    )
    cdf = [math.erfc(x) / 2 for x in (-grid / math.sqrt(2)).tolist()]
    pdf = np.exp(-grid * grid / 2) / math.sqrt(2 * math.pi)
    series = (
        np.array([cdf, pdf, -grid * pdf / 2, (grid * grid - 1) * pdf / 6])
        / _GRID_STEPS ** np.arange(4)[:, None]
    )
    return series[: 4 if dtype == np.float64 else 2].astype(dtype)


def _attend(
    qkv: np.ndarray, sequences: Sequences, n_heads: int, dropout: Dropout
) -> tuple[np.ndarray, Backward]:
    """Apply self-attention within each sequence, given concatenated query, key and value projections.

    A sequence of length 1 can only attend to itself, so its output is its value projection.
    """
    width = qkv.shape[1] // 3
    context, buckets = qkv[:, -width:].copy(), []
    offsets = starts(sequences.lengths)
    bucket_ids = (sequences.lengths - 1) // _BAND_WIDTH
    bucket_ids[sequences.lengths < 2] = -1
    for bucket_id in np.unique(bucket_ids[bucket_ids >= 0]):
        lengths = sequences.lengths[bucket_ids == bucket_id, None]
        positions = np.arange(lengths.max())
        valid = positions < lengths
        rows = offsets[bucket_ids == bucket_id, None] + positions * valid
        output, bucket_backward = _attend_padded(
            qkv[rows], valid & sequences.live[rows], n_heads, dropout
        )
        context[rows[valid]] = output[valid]
        buckets.append((rows, valid, bucket_backward))

    def backward(grad: np.ndarray) -> np.ndarray:
        grad_qkv = np.zeros_like(qkv)
        grad_qkv[:, -width:] = grad
        for rows, valid, bucket_backward in buckets:
            grad_qkv[rows[valid]] = bucket_backward(grad[rows] * valid[..., None])[
                valid
            ]
        return grad_qkv

    return context, backward


def _attend_padded(
    qkv: np.ndarray, mask: np.ndarray, n_heads: int, dropout: Dropout
) -> tuple[np.ndarray, Backward]:
    """Apply scaled dot-product attention to a padded batch, attending only to positions where ``mask`` is true."""
    batch_size, seq_len, width = *mask.shape, qkv.shape[2] // 3
    scale = math.sqrt(n_heads / width)

    def split_heads(x: np.ndarray) -> np.ndarray:
        return x.reshape(batch_size, seq_len, -1, n_heads, width // n_heads).transpose(
            2, 0, 3, 1, 4
        )

    # Masking the values and normalizing the output touches far fewer elements than doing either to the weights.
    qkv[~mask, width:] = 0
    query, key, value = split_heads(qkv)
    weights = query @ np.multiply(key.mT, scale, order="C")
    if max(weights.max(), -weights.min()) > _MAX_SAFE_EXPONENT:
        weights = np.where(mask[:, None, None, :], weights, -np.inf)
        weights -= weights.max(axis=-1, keepdims=True)
    np.exp(weights, out=weights)
    exp_sums = weights.reshape(batch_size, -1, seq_len) @ mask[..., None].astype(
        weights.dtype
    )
    head_to_dims = np.eye(n_heads, dtype=weights.dtype).repeat(width // n_heads, axis=1)
    inv_exp_sums = (1 / exp_sums).reshape(
        batch_size, n_heads, seq_len
    ).mT @ head_to_dims
    output = np.empty_like(inv_exp_sums)
    dropped, dropout_backward = dropout(weights)
    np.matmul(dropped, value, out=split_heads(output)[0])
    output *= inv_exp_sums

    def backward(grad: np.ndarray) -> np.ndarray:
        [grad] = split_heads(grad * inv_exp_sums)
        grad_scores = dropout_backward(grad @ np.multiply(value.mT, scale, order="C"))
        grad_scores -= scale * row_dots(grad, split_heads(output)[0])[..., None]
        grad_scores *= weights
        grad_qkv = np.empty_like(qkv)
        for out, lhs, rhs in zip(
            split_heads(grad_qkv),
            (grad_scores, grad_scores.mT, dropped.mT),
            (key, query, grad),
        ):
            np.matmul(lhs, rhs, out=out)
        grad_qkv[~mask, width:] = 0
        return grad_qkv

    return output, backward
