"""Id hashing for the 32-bit training index and deterministic shuffle keys."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    md5,
    shiftright,
    substring,
    when,
)

# The five primes of the XXH32 specification.
_P1 = 0x9E3779B1
_P2 = 0x85EBCA77
_P3 = 0xC2B2AE3D
_P4 = 0x27D4EB2F
_P5 = 0x165667B1


def _rotate_left(values: np.ndarray, bits: int | np.ndarray) -> np.ndarray:
    return values << bits | values >> 32 - bits


def _xxh32(byte_matrix: np.ndarray) -> np.ndarray:
    """Compute XXH32 (seed 0) for each row of a byte matrix. Rows must be shorter than 32 bytes."""
    n_rows, length = byte_matrix.shape
    words = byte_matrix[:, : length // 4 * 4].copy().view("<u4")
    state = np.full(n_rows, _P5, np.uint32)
    if length >= 16:
        lanes = (
            np.array([_P1 + _P2, _P2, 0, -_P1]).astype(np.uint32) + words[:, :4] * _P2
        )
        lanes = _rotate_left(
            _rotate_left(lanes, 13) * _P1, np.array([1, 7, 12, 18], np.uint32)
        )
        words = words[:, 4:]
        state = lanes.sum(axis=1, dtype=np.uint32)
    state += length
    for word in words.T:
        state = _rotate_left(state + word * _P3, 17) * _P4
    for byte in byte_matrix[:, length // 4 * 4 :].T.astype(np.uint32):
        state = _rotate_left(state + byte * _P5, 11) * _P1
    for shift, prime in ((15, _P2), (13, _P3), (16, 1)):
        state = (state ^ state >> shift) * prime
    return state


def training_index(id_col: str) -> Column:
    """Hash a non-null id's decimal string with unsigned XXH32 (seed 0). Spark only provides the 64-bit variant."""

    @arrow_udf("bigint")
    def hash_digits(id_strings: pa.Array) -> pa.Array:
        lengths = pc.binary_length(id_strings).to_numpy()
        hashes = np.empty(len(id_strings), np.int64)
        for length in np.unique(lengths).tolist():
            same_length_ids = id_strings.filter(lengths == length)
            id_bytes = np.frombuffer(
                same_length_ids.buffers()[2], np.uint8, len(same_length_ids) * length
            )
            hashes[lengths == length] = _xxh32(id_bytes.reshape(-1, length))
        return pa.array(hashes)

    return hash_digits(col(id_col).cast("bigint").cast("string"))


def shuffle_key(id_col: str, seed: int = 0, epoch: Column | int = 0) -> Column:
    """Return an MD5 hex digest to sort by for a deterministic shuffle that is independent of partitioning.

    The hash input is the decimal id followed by ``:s<seed>`` and ``:e<epoch>``, each omitted when its value is 0.
    """
    epoch = lit(epoch)
    seed_tag = lit(f"s{seed}" if seed else None)
    epoch_tag = when(epoch != 0, concat(lit("e"), epoch.cast("string")))
    return md5(concat_ws(":", col(id_col).cast("string"), seed_tag, epoch_tag))


def digest_bucket(key: Column, n_buckets: int) -> Column:
    """Map a hex digest to one of ``n_buckets`` equal-width buckets, numbered in ascending digest order."""
    return shiftright(
        conv(substring(key, 1, 8), 16, 10).cast("bigint") * n_buckets, 32
    ).cast("int")


def in_digest_buckets(key: Column, start: int, end: int, n_buckets: int) -> Column:
    """Check ``start <= digest_bucket(key, n_buckets) < end`` without the cost of parsing the digest."""
    low, high = (-(-(bucket << 32) // n_buckets) for bucket in (start, end))
    return substring(key, 1, 8).between(f"{low:08x}", f"{high - 1:08x}")
