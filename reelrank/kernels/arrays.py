"""Conversions between Arrow lists and NumPy. Ragged arrays are stored as flat values plus per-list lengths."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of lists summed per chunk; small enough for the accumulators to fit in the CPU cache.
_CHUNK_LISTS = 512


def configure_allocator() -> None:
    """Avoid page faults on temporary arrays: glibc retains blocks up to the size of the largest one it has freed.

    Arrow is set to use the same heap, so a worker doesn't retain freed memory in two pools.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    np.empty(30 << 20, np.uint8)


def chunks(rows: pa.Array | pa.RecordBatch, size: int) -> list:
    """Split the input into consecutive slices of at most ``size`` rows."""
    return [rows.slice(start, size) for start in range(0, len(rows), size)]


def pack(table: pa.Table | pa.RecordBatch) -> bytes:
    """Serialize a table to Arrow IPC bytes, so Spark can transfer it without per-row overhead."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write(table)
    return sink.getvalue().to_pybytes()


def unpack(payload: bytes | pa.Buffer) -> pa.Table:
    """Deserialize the output of ``pack`` into a table."""
    return pa.ipc.open_stream(payload).read_all()


def to_numpy(values: pa.Array) -> np.ndarray:
    """Convert a numeric Arrow array with no nulls to NumPy."""
    return values.to_numpy(zero_copy_only=False)


def flat(lists: pa.Array) -> np.ndarray:
    """Recursively flatten a list column into a 1-D NumPy array."""
    return to_numpy(pc.list_flatten(lists, recursive=True))


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return to_numpy(pc.list_value_length(lists).fill_null(0)).astype(np.int64)


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert a column of vectors or vector sequences to a float64 matrix with one row per vector."""
    return flat(vectors).astype(np.float64, copy=False).reshape(-1, width)


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and per-list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_binaries(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Encode a ragged array as an Arrow binary array, storing each list as raw bytes."""
    offsets = pa.array(np.append(0, np.cumsum(lengths)) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def from_binaries(values: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``to_binaries`` into flat values and lengths. Nulls are treated as empty lists."""
    values = values.fill_null(b"").cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data[offsets[0] : offsets[-1]], dtype),
        np.diff(offsets) // dtype.itemsize,
    )


def starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flat array."""
    return np.cumsum(lengths) - lengths


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flat value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_list(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each flat value within its list."""
    return np.arange(lengths.sum()) - np.repeat(starts(lengths), lengths)


def prepend(
    prefixes: np.ndarray, vectors: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend one vector to each sequence and return the updated vectors and lengths."""
    return np.insert(vectors, starts(lengths), prefixes, axis=0), lengths + 1


def lookup_indices(sorted_ids: np.ndarray, query_ids: np.ndarray) -> np.ndarray:
    """Return the index of each query id in ``sorted_ids``, or ``len(sorted_ids)`` if it is missing."""
    indices = np.searchsorted(sorted_ids, query_ids)
    if len(sorted_ids):
        indices[sorted_ids.take(indices, mode="clip") != query_ids] = len(sorted_ids)
    return indices


def row_dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute dot products along the last axis."""
    return np.einsum("...i,...i->...", left, right)


def inverse_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the reciprocal L2 norm of each row as a column vector, with 0 for zero rows."""
    norms = np.sqrt(row_dots(matrix, matrix))[..., None]
    return np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Zero rows stay zero."""
    return matrix * inverse_norms(matrix)


def gather_sum(
    vectors: np.ndarray, indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Gather and sum the vectors for each list of row indices, batching lists of similar length."""
    sums = np.zeros((len(lengths), vectors.shape[1]))
    offsets = starts(lengths)
    longest_first = np.argsort(-lengths, kind="stable")
    for start in range(0, len(lengths), _CHUNK_LISTS):
        chunk = longest_first[start : start + _CHUNK_LISTS]
        chunk_sums = sums[chunk]
        chunk_offsets = offsets[chunk]
        for position, n_active in enumerate(
            np.searchsorted(-lengths[chunk], -np.arange(lengths[chunk[0]]))
        ):
            chunk_sums[:n_active] += vectors.take(
                indices[chunk_offsets[:n_active] + position], axis=0
            )
        sums[chunk] = chunk_sums
    return sums


def reduce_lists(
    reducer: np.ufunc, vectors: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Reduce each sequence to one vector. Empty sequences yield a zero vector."""
    reduced = np.zeros((len(lengths), vectors.shape[1]), vectors.dtype)
    non_empty = lengths > 0
    if non_empty.any():
        reduced[non_empty] = reducer.reduceat(
            vectors, starts(lengths)[non_empty], axis=0
        )
    return reduced
