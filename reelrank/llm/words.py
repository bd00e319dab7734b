"""Vectorised word tokenisation and hashing, with words represented as byte ranges."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.kernels import arrays

ROLLING_BASES = (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03)

_LANE_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(_LANE_BYTES + 1)], np.uint64
)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching the pattern to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
LOWER_ALPHANUMERIC = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], n_bytes: int = 1 << 20, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of consecutive rows with about ``n_bytes`` of data in ``column``. Values are never split.

    Workers are reused across tasks, so Arrow and NumPy share one heap and unused memory is released at the end.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    arrays.configure_allocator()
    for batch in batches:
        chunk_ids = (
            arrays.starts(arrays.to_numpy(pc.binary_length(batch[column]))) // n_bytes
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)
    pa.system_memory_pool().release_unused()


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finaliser."""
    values = values ^ values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def rolling_hash(
    hashes: np.ndarray, window_size: int, base: int = ROLLING_BASES[0]
) -> np.ndarray:
    """Compute the polynomial hash of the ``window_size`` words starting at each word, ignoring text boundaries."""
    powers, inverses = (
        np.cumprod(np.full(len(hashes), pow(base, sign, 1 << 64), np.uint64))
        for sign in (1, -1)
    )
    prefix_sums = np.cumsum(np.pad(hashes * powers, (1, window_size - 1)))
    return (prefix_sums[window_size:] - prefix_sums[:-window_size]) * inverses


@dataclass(frozen=True)
class Words:
    """Tokenised texts with a global word index: word i is ``data[starts[i]:ends[i]]``.

    Text t has ``counts[t]`` words and spans ``data`` from ``bounds[t]`` to the space just before ``bounds[t + 1]``.
    """

    data: bytes
    inside: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, char_class: bytes = NON_SPACE, lower: bool = False
    ) -> Words:
        """Tokenise a binary column into maximal runs of ``char_class`` bytes, lower-casing ASCII first if ``lower``."""
        data = b" ".join([b"", *texts.to_pylist(), b" " * _LANE_BYTES])
        data = data.lower() if lower else data
        word_mask = np.frombuffer(data.translate(char_class), bool)
        edges = np.flatnonzero(word_mask[1:] != word_mask[:-1])
        starts, ends = edges[0::2] + 1, edges[1::2] + 1
        bounds = np.cumsum(np.append(0, arrays.to_numpy(pc.binary_length(texts))) + 1)
        return cls(
            data,
            word_mask,
            bounds,
            starts,
            ends,
            np.diff(np.searchsorted(starts, bounds)),
        )

    def room(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return np.repeat(np.cumsum(self.counts), self.counts) - np.arange(
            len(self.starts)
        )

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(0, np.cumsum(self.ends - self.starts)).astype(np.int32)
        word_bytes = np.frombuffer(self.data, np.uint8)[self.inside]
        return pa.Array.from_buffers(
            pa.binary(),
            len(self.starts),
            [None, *map(pa.py_buffer, (offsets, word_bytes))],
        )

    def hashes(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Compute a 64-bit hash of each selected word, reading eight bytes at a time."""
        lanes = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        starts = self.starts[selection]
        lengths = self.ends[selection] - starts

        def hash_lane(start: np.ndarray, n_left: np.ndarray) -> np.ndarray:
            return mix64(
                mix64(lanes[start] & _LOW_BYTE_MASKS[np.minimum(n_left, _LANE_BYTES)])
                + n_left.view(np.uint64)
            )

        hashes = hash_lane(starts, lengths)
        long_idx = np.flatnonzero(lengths > _LANE_BYTES)
        n_extra = (lengths[long_idx] - 1) // _LANE_BYTES
        word_idx = np.repeat(long_idx, n_extra)
        offsets = (arrays.positions_in_list(n_extra) + 1) * _LANE_BYTES
        np.add.at(
            hashes,
            word_idx,
            hash_lane(starts[word_idx] + offsets, lengths[word_idx] - offsets),
        )
        return hashes
