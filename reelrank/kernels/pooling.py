"""Masking and pooling of vector sequences."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from reelrank.kernels.arrays import parent_indices, positions_in_list, reduce_lists

Backward = Callable[[np.ndarray], np.ndarray]


class Sequences:
    """Ragged sequences with all-zero vectors masked out. The remaining vectors retain their original positions.

    ``cls`` pooling reads the first position even when it is masked, so that mode retains it with ``live`` set to False.
    """

    def __init__(self, vectors: np.ndarray, lengths: np.ndarray, mode: str):
        seq_idx = parent_indices(lengths)
        position = positions_in_list(lengths)
        is_nonzero = vectors.any(axis=1)
        mask = is_nonzero
        if mode == "cls":
            has_nonzero = np.bincount(seq_idx[is_nonzero], minlength=len(lengths)) > 0
            mask = is_nonzero | ((position == 0) & has_nonzero[seq_idx])
        self.mode = mode
        self.vectors = vectors[mask]
        self.owner = seq_idx[mask]
        self.position = position[mask]
        self.live = is_nonzero[mask]
        self.lengths = np.bincount(self.owner, minlength=len(lengths))

    def pool(self, values: np.ndarray) -> tuple[np.ndarray, Backward]:
        """Pool ``values`` (one row per retained vector) by sequence. Return the result and its backward function."""
        if self.mode == "max":
            pooled = reduce_lists(np.maximum, values, self.lengths)
            return pooled, lambda grad: grad[self.owner] * (
                values == pooled[self.owner]
            )
        weights = self._shares().astype(values.dtype)[:, None]
        return (
            reduce_lists(np.add, values * weights, self.lengths),
            lambda grad: grad[self.owner] * weights,
        )

    def _shares(self) -> np.ndarray:
        length = self.lengths[self.owner]
        if self.mode == "mean":
            return 1 / length
        if self.mode == "mean_sqrt_len_tokens":
            return 1 / np.sqrt(length)
        if self.mode == "weightedmean":
            return (self.position + 1) / np.bincount(self.owner, self.position + 1)[
                self.owner
            ]
        if self.mode == "lasttoken":
            return positions_in_list(self.lengths) == length - 1
        return self.position == 0
